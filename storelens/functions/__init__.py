"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from storelens.functions.text import (capitalize_name, email_domain, format_measure, full_name, json_number,
                                      json_rate, split_fields)
from storelens.functions.time import duration_seconds, duration_text, season, tenure_text
from storelens.functions.scoring import weighted_score

__all__ = [
    "capitalize_name", "email_domain", "format_measure", "full_name", "json_number", "json_rate",
    "split_fields", "duration_seconds", "duration_text", "season", "tenure_text", "weighted_score",
]
