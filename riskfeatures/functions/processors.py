"""Card-processor naming: family from the attempt's ``pp`` text and the processor itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processor families, in the order they are tested; the first one found in pp wins.
PROCESSOR_FAMILIES = ("CardPay", "Acquired", "VirtualPay", "Ecommpay", "ISignThis", "DCash", "Apexx", "Fiserv")
DEFAULT_FAMILY = "PreAuth"

# The processor is the maximal run of ASCII word characters that ends the text.
PROCESSOR_PATTERN = "([A-Za-z0-9_]+)\\z"


def processor_family(pp: Column, families: tuple[str, ...] = PROCESSOR_FAMILIES) -> Column:
    """First family found in pp as a case-sensitive substring, else 'PreAuth' (NULL pp included)."""
    first, *rest = families
    chain = reduce(lambda acc, fam: acc.when(pp.contains(fam), F.lit(fam)), rest, F.when(pp.contains(first), F.lit(first)))
    return chain.otherwise(F.lit(DEFAULT_FAMILY))


def processor_name(pp: Column) -> Column:
    """Trailing word of pp; NULL when pp ends in a space, dot, newline or other non-word character."""
    return F.nullif(F.regexp_extract(pp, PROCESSOR_PATTERN, 1), F.lit(""))
