"""SQL fragments shared by the DuckDB statements that state what jobs return."""

from echoframe.schema import MEASURES

# Current pings in DuckDB: latest load per ping_id, NaN turned into NULL, times as naive UTC.
CURRENT_PINGS_SQL = """
SELECT ping_id, platform, source_file, timezone('UTC', ts) AS ts, timezone('UTC', loaded_at) AS loaded_at,
       {measures}
FROM pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY loaded_at DESC) = 1
""".format(measures=", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES))


def with_current(sql: str) -> str:
    """Prefix a statement with the ``cur`` view of current pings."""
    return f"WITH cur AS ({CURRENT_PINGS_SQL})\n{sql}"
