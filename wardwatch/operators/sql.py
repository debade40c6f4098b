"""DuckDB SQL equivalents of the merge and graph operators, used by the jobs' ``sql`` modules."""

from collections.abc import Sequence


def all_not_null(columns: Sequence[str]) -> str:
    return (
        "(" + " AND ".join(["true", *(f"{name} IS NOT NULL" for name in columns)]) + ")"
    )


def latest_per_key(
    table: str, key_cols: Sequence[str], version_cols: Sequence[str]
) -> str:
    order_by = ", ".join(f"{name} DESC" for name in version_cols)
    return f"""(SELECT * FROM {table} WHERE {all_not_null(key_cols)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY {order_by}) = 1)"""


def upsert(
    target: str,
    source: str,
    columns: Sequence[str],
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> str:
    select_list = ", ".join(columns)
    join_keys = ", ".join(key_cols)
    return f"""
        WITH old AS (FROM {target}), incoming AS (FROM {source}),
             winners AS (SELECT {select_list} FROM {latest_per_key("incoming", key_cols, version_cols)})
        SELECT {select_list} FROM old ANTI JOIN winners USING ({join_keys})
        UNION ALL SELECT winners.* FROM winners JOIN old USING ({join_keys})
        UNION ALL SELECT {select_list} FROM winners ANTI JOIN old USING ({join_keys})
        UNION ALL SELECT {select_list} FROM incoming WHERE NOT {all_not_null(key_cols)}"""


def connected_components(vertices: str, edges: str) -> str:
    """Build SQL mapping each ``id`` to its lowest reachable id. Edges (a, b) must be symmetric."""
    return f"""(
        WITH RECURSIVE reached(id, component) AS (
            SELECT id, id FROM {vertices} WHERE id NOT IN (SELECT a FROM {edges} WHERE b < a)
            UNION SELECT b, component FROM reached JOIN {edges} ON a = id)
        SELECT id, min(component) AS component FROM reached GROUP BY id)"""
