"""DuckDB SQL equivalents of the output tables of ``uploads``."""

from sitevec.plans.rules_sql import COMPANY, clean_company_rows, utc_day
from sitevec.plans.uploads_sql import READ_COMPANIES

LANDED_COMPANIES = f"""
SELECT object_id, record_no, {utc_day("uploaded_at")} AS upload_day, {COMPANY}
FROM {clean_company_rows(f"({READ_COMPANIES})")} JOIN csv_objects USING (object_id)
"""
