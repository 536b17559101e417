"""Sources and sinks: raw extracts in, Parquet and CSV tables out."""

from surveyframe.sources.extracts import (
    SurveyTables,
    label_extract,
    null_tokens,
    read_extract,
    read_stacked,
    read_table,
    stack_extracts,
    upper_case_columns,
)
from surveyframe.sources.sinks import job_folder, shared_dir, write_preview, write_table

__all__ = [
    "SurveyTables",
    "job_folder",
    "label_extract",
    "null_tokens",
    "read_extract",
    "read_stacked",
    "read_table",
    "shared_dir",
    "stack_extracts",
    "upper_case_columns",
    "write_preview",
    "write_table",
]
