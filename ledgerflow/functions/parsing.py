"""Validity rules and casts for landed event text.

Raw events arrive as text.  Every rule here is a Spark SQL expression
string, so the same text drives DataFrame code (through ``F.expr``) and
stored catalog views (which must be plain SQL over catalog relations).
All of them run inside whole-stage codegen; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of an event time in the landing files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text patterns a readable value must match.  ids and amounts may carry
# white space around them; event times must match exactly.
ID_PATTERN = r"^\s*[0-9]+\s*$"
AMOUNT_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Quarantine reasons, in the order the checks are applied.
REASONS = ("bad_id", "bad_amount", "bad_updated_at")


def strip_sql(col: str) -> str:
    """SQL removing white space at both ends (``trim`` only removes spaces)."""
    return rf"regexp_replace({col}, r'^\s+|\s+$', '')"


def id_ok_sql(col: str = "id") -> str:
    # Digits beyond 64 bits match the pattern but are no readable id.
    return f"({col} IS NULL OR ({col} rlike r'{ID_PATTERN}' AND try_cast({col} AS BIGINT) IS NOT NULL))"


def amount_ok_sql(col: str = "amount") -> str:
    return f"({col} IS NULL OR {col} rlike r'{AMOUNT_PATTERN}')"


def time_ok_sql(col: str = "updated_at") -> str:
    # The pattern fixes the layout; the cast rejects impossible dates such as 2024-02-30.
    return (
        f"({col} IS NULL OR ({col} rlike r'{TIME_PATTERN}' "
        f"AND {col} >= '0001' AND try_cast({col} AS TIMESTAMP_NTZ) IS NOT NULL))"
    )


def reason_sql(id_col: str = "id", amount_col: str = "amount", time_col: str = "updated_at") -> str:
    """First failing check as a reason string, NULL for a readable row."""
    return (
        f"CASE WHEN NOT {id_ok_sql(id_col)} THEN 'bad_id' "
        f"WHEN NOT {amount_ok_sql(amount_col)} THEN 'bad_amount' "
        f"WHEN NOT {time_ok_sql(time_col)} THEN 'bad_updated_at' END"
    )


def valid_sql(id_col: str = "id", amount_col: str = "amount", time_col: str = "updated_at") -> str:
    return f"({id_ok_sql(id_col)} AND {amount_ok_sql(amount_col)} AND {time_ok_sql(time_col)})"


def event_id_sql(col: str = "id") -> str:
    """id text as a 64-bit integer; only for rows already known readable."""
    return f"CAST({strip_sql(col)} AS BIGINT)"


def amount_sql(col: str = "amount") -> str:
    return f"CAST({strip_sql(col)} AS DOUBLE)"


def event_time_sql(col: str = "updated_at") -> str:
    return f"CAST({col} AS TIMESTAMP_NTZ)"


def staged_select_sql(prefix: str = "") -> list[str]:
    """Select list turning readable raw columns into the staged schema."""
    p = prefix
    return [
        f"{event_id_sql(p + 'id')} AS event_id",
        f"{p}event_type AS event_type",
        f"{p}user_id AS user_id",
        f"{amount_sql(p + 'amount')} AS amount",
        f"{p}status AS status",
        f"{event_time_sql(p + 'updated_at')} AS updated_at",
    ]


def strict_event_id(col: str = "id") -> Column:
    """Cast that fails the job on unreadable text.

    Fractional text rounds half away from zero (through a 38-digit decimal),
    surrounding white space is ignored and NULL stays NULL.
    """
    c = F.col(col)
    parsed = F.expr(f"try_cast({strip_sql(col)} AS DECIMAL(38,0))")
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(parsed.isNotNull(), parsed.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable id: "), c)).cast("bigint"))
    )


def strict_amount(col: str = "amount") -> Column:
    c = F.col(col)
    parsed = F.expr(f"try_cast({strip_sql(col)} AS DOUBLE)")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unreadable amount: "), c)).cast("double"))
    )


def strict_event_time(col: str = "updated_at") -> Column:
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(F.expr(time_ok_sql(col)), F.expr(event_time_sql(col)))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable updated_at: "), c)).cast("timestamp_ntz"))
    )


def stripped(col: str) -> Column:
    return F.expr(strip_sql(col))


def normalized(col: str) -> Column:
    """Lower-cased with white space removed at both ends."""
    return F.lower(stripped(col))
