"""Column expressions shared by the operators; all are built-in Spark expressions."""

from riskfeatures.functions.identifiers import (
    CRYPTO_CURRENCIES,
    TOKEN_PATTERN,
    email_domain,
    is_email,
    is_login,
    is_user_id,
    split_tokens,
)
from riskfeatures.functions.numeric import money, ratio_rounded, whole_number
from riskfeatures.functions.sampling import hash_draw
from riskfeatures.functions.processors import PROCESSOR_FAMILIES, processor_family, processor_name
from riskfeatures.functions.dominant import dominant_among, dominant_value
from riskfeatures.functions.timeutil import utc_date, utc_midnight

__all__ = [
    "CRYPTO_CURRENCIES",
    "TOKEN_PATTERN",
    "email_domain",
    "is_email",
    "is_login",
    "is_user_id",
    "split_tokens",
    "money",
    "ratio_rounded",
    "whole_number",
    "hash_draw",
    "PROCESSOR_FAMILIES",
    "processor_family",
    "processor_name",
    "dominant_among",
    "dominant_value",
    "utc_date",
    "utc_midnight",
]
