"""Shared DuckDB SQL fragments used by the DuckDB statements of the query results."""

# UTC date of a raw match-date text, NULL when unusable (DuckDB dialect).
# Use with str.format(col=...).
MATCH_DATE_SQL = (
    "(CASE WHEN regexp_matches({col}, "
    "'^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?$') "
    "THEN CASE WHEN regexp_matches({col}, "
    "'^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
    "THEN CAST(timezone('UTC', TRY_CAST({col} AS TIMESTAMPTZ)) AS DATE) "
    "ELSE CAST(TRY_CAST({col} AS TIMESTAMP) AS DATE) END END)"
)

# Distinct performances rows (identical rows count once).
DISTINCT_PERFORMANCES_SQL = "(SELECT DISTINCT * FROM performances)"

# Balls from overs in cricket notation (DuckDB dialect). Use with str.format(col=...).
BALLS_FROM_OVERS_SQL = (
    "CAST(floor({col}) * 6 + (floor(round({col} * 10, 6)) - floor({col}) * 10) AS BIGINT)"
)
