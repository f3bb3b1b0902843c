SELECT batch_date, report, row_no, file_name, line_no, kind FROM reported_findings
