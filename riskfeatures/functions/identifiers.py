"""Watch-list tokens, identifier tests and email domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than comma, space, tab, newline, carriage
# return and form feed.  Vertical tab, no-break space, ';' and ':' stay inside tokens.
TOKEN_PATTERN = "[^, \\t\\n\\r\\f]+"

# A login contains a trading-login prefix directly followed by an ASCII digit.
LOGIN_PATTERN = "(CR|MX|MLT|MF)[0-9]"

# A user id is the whole token made of 7 or 8 ASCII digits (\z: no final-newline leeway).
USER_ID_PATTERN = "^[0-9]{7,8}\\z"

# Currency codes counted as crypto accounts, case-sensitive.
CRYPTO_CURRENCIES = (
    "BTC", "ETH", "ETC", "LTC", "BCH", "IDK", "UST", "USB", "DAI",
    "PAX", "BUSD", "EURS", "SAI", "TUSD", "USDC", "USDK", "eUSDT",
)


def split_tokens(cell: Column) -> Column:
    """Tokens of a free-text cell in order; NULL stays NULL, blank gives an empty array."""
    return F.regexp_extract_all(cell, F.lit(TOKEN_PATTERN), 0)


def is_login(token: Column) -> Column:
    return F.coalesce(token.rlike(LOGIN_PATTERN), F.lit(False))


def is_email(token: Column) -> Column:
    return F.coalesce(token.contains("@"), F.lit(False))


def is_user_id(token: Column) -> Column:
    return F.coalesce(token.rlike(USER_ID_PATTERN), F.lit(False))


def email_domain(email: Column) -> Column:
    """All text after the first '@', kept exactly; NULL without '@' or when nothing follows."""
    at = F.instr(email, "@")
    return F.when(at > 0, F.nullif(F.substr(email, at + F.lit(1)), F.lit("")))
