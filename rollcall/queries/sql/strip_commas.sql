SELECT * REPLACE (
    nullif(replace(nhs_no, ',', ''), '') AS nhs_no,
    nullif(replace(chi_no, ',', ''), '') AS chi_no,
    nullif(replace(hsc_no, ',', ''), '') AS hsc_no,
    nullif(replace(first_name, ',', ''), '') AS first_name,
    nullif(replace(last_name, ',', ''), '') AS last_name,
    nullif(replace(postcode, ',', ''), '') AS postcode,
    nullif(replace(hospital, ',', ''), '') AS hospital
)
FROM distinct_extract
