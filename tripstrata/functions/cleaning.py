"""Column-level cleaning functions. None of them drops rows or estimates missing measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripstrata.functions.inlining import prevent_inlining
from tripstrata.functions.predicates import Domain, in_domain_sql


def conform_code(column: str, domain: Domain, unknown_code: int) -> Column:
    """Map null and out-of-domain codes to the unknown member so foreign keys always resolve."""
    return expr(f"coalesce({_int_if_in_domain(column, domain)}, {unknown_code})")


def null_if_out_of_domain(column: str, domain: Domain) -> Column:
    """Return the value as an integer if it is in ``domain``, otherwise null."""
    return expr(_int_if_in_domain(column, domain))


def _int_if_in_domain(column: str, domain: Domain) -> str:
    return f"int(if({in_domain_sql(column, domain)}, {column}, NULL))"


def to_decimal(
    column: str,
    precision: int,
    scale: int = 2,
    *,
    fill_zero: bool = False,
    compact: bool = False,
) -> Column:
    """Cast a double to a decimal, rounding its shortest representation half away from zero (1.005 -> 1.01).

    NaN and infinities become null; a null becomes 0 with ``fill_zero``. Under ANSI mode, Spark's
    default, decimal overflow fails the job. This is intentional: a null result would bypass
    the outlier rules.

    ``compact`` produces the same values with a shorter but slower expression. Use it for columns in
    filters, since Spark inlines the expression into every predicate.
    """
    value = f"coalesce({column}, 0)" if fill_zero else column
    decimal_type = f"decimal({precision},{scale})"
    limit = 10.0 ** min(precision - scale - 1, 7)
    if compact:
        return expr(f"CAST({value} AS {decimal_type})")
    # Spark's cast formats the double as a string and parses it. For multiples of 0.01, casting via
    # an interval produces the same decimal using integer arithmetic.
    use_fast_path = f"abs({value}) < {limit}D AND rint({value} * 100D) / 100D = {value}"
    cast_sql = f"if({use_fast_path}, CAST(INTERVAL 1 SECOND * {value} AS {decimal_type}), CAST({value} AS {decimal_type}))"
    return expr(prevent_inlining(cast_sql))


def parse_flag(column: str) -> Column:
    """Parse Y or N as a boolean, ignoring case and padding. Other values, such as ``yes``, become null."""
    return expr(f"try_element_at(map('Y', true, 'N', false), upper(trim({column})))")


def normalize_text(column: str) -> Column:
    """Trim and uppercase a string, returning null if the result is empty."""
    return expr(f"upper(nullif(trim({column}), ''))")
