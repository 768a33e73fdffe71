"""Helpers for the reference SQL kept beside the jobs."""


def naive_utc(sql: str, *columns: str) -> str:
    """Wrap DuckDB SQL so the named instant columns come out as UTC wall-clock timestamps.

    Spark returns instants rendered in a UTC session as plain timestamps;
    this gives the reference SQL the same shape.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql.strip()}) AS q"
