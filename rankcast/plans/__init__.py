"""Jobs: each reads a folder of source tables and returns one result table.

Every job takes ``(spark, folder)``, where ``folder`` holds the source
tables as ``<name>.parquet``. Jobs that publish tables write them under a
fresh run folder of the storage root (see ``rankcast.session``) and return
what they wrote, read back.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_expected_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
