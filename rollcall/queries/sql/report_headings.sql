-- The heading at each position of each report; a spacer has none.
WITH layouts (report, headings) AS (VALUES
    ('TRACED DATA', 'Registry ID,NHS number,CHI number,HSC number,First name,Last name,'
        || 'Date of birth,Date of death,Gender,Postcode,Hospital,,,Tracing code,NHS number traced,'
        || 'First name traced,Last name traced,Alias first name traced,Alias last name traced,'
        || 'Date of birth traced,Date of death traced,Gender traced,Postcode traced,'
        || 'Address 1,Address 2,Address 3,Address 4,Address 5'),
    ('NHS NUM DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,'
        || 'CHI number,HSC number,,,Traced NHS number,Comment'),
    ('DOB DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,'
        || 'Date of birth,,,Traced DOB,Comment'),
    ('DOD DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,'
        || 'Date of death,,,Traced DOD,Comment'),
    ('SEX DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,'
        || 'Gender,,,Traced gender,Comment'),
    ('POSTCODE DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,'
        || 'Postcode,,,Traced postcode,Comment'),
    ('NAME DIFF', 'Registry ID,First name,Last name,Hospital,NHS number,,,Traced first name,'
        || 'Traced last name,Traced alias first name,Traced alias last name,Comment')
)
SELECT report, generate_subscripts(string_split(headings, ','), 1) AS position,
    nullif(unnest(string_split(headings, ',')), '') AS heading
FROM layouts
