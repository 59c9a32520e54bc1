"""The store's id-column families and the objects that depend on batch_log.

A *family* is one kind of id stored under several names in several tables
(the batch id appears in the batch log, its feed, the marks, the run log,
account values and every fact table).  A family changes width as a whole,
so the specs below list every column of each family once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from keyshift.operators.keys import Link
from keyshift.sources.store import FACT_TABLES


@dataclass(frozen=True)
class FamilyColumn:
    """One id column: the table, its name, the family it belongs to and
    whether the table allows nulls in it."""

    table: str
    column: str
    family: str
    nullable: bool = True


def _fact_batch_columns() -> list[FamilyColumn]:
    return [FamilyColumn(t, "batch_log_id", "batch", True) for t in FACT_TABLES]


# Every id-family column of the store, family by family.
KEY_FAMILIES: list[FamilyColumn] = [
    FamilyColumn("batch_log", "batch_log_id", "batch", False),
    FamilyColumn("batch_log_feed", "batch_log_id", "batch", False),
    FamilyColumn("stat_group_max_batch", "max_batch_log_id", "batch", False),
    FamilyColumn("execution_event", "batch_log_id", "batch", True),
    FamilyColumn("account_stat_value", "atomic_stat_batch_log_id", "batch", False),
    FamilyColumn("account_stat_value", "batch_log_id", "batch", True),
    *_fact_batch_columns(),
    FamilyColumn("batch_log", "batch_process_id", "process", False),
    FamilyColumn("execution_event", "execution_event_id", "event", False),
    FamilyColumn("batch_type", "batch_type_id", "type", False),
    FamilyColumn("execution_event", "batch_type_id", "type", False),
]

# The batch family plus the process id: the columns whose 16-bit range
# decides whether a rollback of the widening is possible.
BATCH_AUDIT_COLUMNS: list[FamilyColumn] = [
    c for c in KEY_FAMILIES if c.family == "batch" or c.family == "process"
]

# Id links of the store: every child column and the key it refers to.
STORE_LINKS: list[Link] = [
    *[Link(t, "batch_log_id", "batch_log", "batch_log_id") for t in FACT_TABLES],
    Link("execution_event", "batch_log_id", "batch_log", "batch_log_id"),
    Link("account_stat_value", "batch_log_id", "batch_log", "batch_log_id"),
    Link("account_stat_value", "atomic_stat_batch_log_id", "batch_log", "batch_log_id"),
    Link("stat_group_max_batch", "max_batch_log_id", "batch_log", "batch_log_id"),
    Link("execution_event", "batch_type_id", "batch_type", "batch_type_id"),
]


@dataclass(frozen=True)
class SortedCopy:
    """A sorted, projected copy of a table (what a database calls an index)."""

    name: str
    keys: tuple[str, ...]
    include: tuple[str, ...] = ()
    compression: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's keys, sorted copies and statistics profiles."""

    name: str
    primary_key: tuple[str, ...] | None = None
    primary_key_name: str | None = None
    unique_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    copies: tuple[SortedCopy, ...] = ()
    statistics: dict[str, tuple[str, ...]] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()


# batch_log: its key, its unique key, the copies serving process, run,
# timeline and group lookups, and its two statistics profiles.
BATCH_LOG_SPEC = TableSpec(
    name="batch_log",
    primary_key=("batch_log_id",),
    primary_key_name="pk_batch_log",
    unique_keys={"ux_batch_log": ("batch_log_id", "org_id", "batch_end_date")},
    copies=(
        SortedCopy("ix_batch_log_process", ("batch_process_id",),
                   ("batch_log_id", "org_id", "batch_start_date", "batch_end_date"), "zstd"),
        SortedCopy("ix_batch_log_process_run", ("batch_process_id", "batch_process_uid"), (), "zstd"),
        SortedCopy("ix_batch_log_process_start", ("batch_process_id", "batch_start_date"),
                   ("batch_log_id", "stat_group_id", "batch_end_date"), "zstd"),
        SortedCopy("ix_batch_log_group", ("stat_group_id",),
                   ("batch_log_id", "org_id", "batch_start_date", "batch_end_date", "process_begin_date",
                    "processing_end_date", "date_activated", "batch_uid", "batch_process_id",
                    "batch_process_uid"), "zstd"),
    ),
    statistics={
        "st_batch_log_process_run": ("batch_process_id", "batch_process_uid"),
        "st_batch_log_group": ("batch_log_id", "stat_group_id"),
    },
    not_null=("batch_log_id", "org_id", "stat_group_id", "batch_start_date", "process_begin_date",
              "batch_uid", "batch_process_id", "batch_process_uid"),
)

# Statistics objects of the fact tables and batch_log: table -> column lists.
STATISTICS_OBJECTS: list[tuple[str, tuple[str, ...]]] = [
    ("stat_bigint", ("stat_id", "batch_log_id")),
    ("stat_bit", ("stat_id", "batch_log_id")),
    ("stat_date", ("batch_log_id", "stat_id")),
    ("stat_decimal1602", ("batch_log_id", "stat_id", "partition_id", "key_element_id")),
    ("stat_nchar100", ("stat_id", "partition_id", "key_element_id", "batch_log_id")),
    ("batch_log", ("batch_process_id", "batch_process_uid")),
    ("batch_log", ("batch_log_id", "stat_group_id")),
]


@dataclass(frozen=True)
class Dependent:
    """Something kept for some columns of a table that has to be rebuilt when they change:
    an ``index`` (a sorted copy that also carries ``include``), ``statistics`` (a density
    profile), or a ``primary_key`` or ``unique`` key."""

    table: str
    kind: str
    columns: tuple[str, ...]
    include: tuple[str, ...] = ()


# What depends on the ids of the fact, mark and run tables.
STORE_DEPENDENTS: list[Dependent] = [
    *[Dependent(t, "index", ("key_element_id",), ("partition_id", "stat_id", "stat_value", "batch_log_id"))
      for t in FACT_TABLES],
    *[Dependent(t, "index", ("batch_log_id",), ("stat_id",)) for t in FACT_TABLES],
    *[Dependent(t, "statistics", columns) for t, columns in STATISTICS_OBJECTS if t in FACT_TABLES],
    Dependent("batch_log", "primary_key", ("batch_log_id",)),
    Dependent("execution_event", "primary_key", ("execution_event_id",)),
    Dependent("batch_type", "primary_key", ("batch_type_id",)),
    Dependent("stat_group_max_batch", "unique",
              ("stat_group_id", "stat_group_max_batch_id", "max_batch_log_id", "date_activated")),
]

# The id columns of those tables, which are widened together.
STORE_ID_COLUMNS: list[FamilyColumn] = [
    c for c in KEY_FAMILIES if c.family != "event" and c.table in {d.table for d in STORE_DEPENDENTS}
]


@dataclass(frozen=True)
class BatchLink:
    """A column that names a batch, and what happens to its row if the batch is withdrawn:
    the row is removed (``delete``), or it stays and the column becomes null (``unlink``)."""

    table: str
    column: str
    rule: str = "delete"


BATCH_LINKS: list[BatchLink] = [
    BatchLink("batch_log", "batch_log_id"),
    *[BatchLink(t, "batch_log_id") for t in FACT_TABLES],
    BatchLink("stat_group_max_batch", "max_batch_log_id"),
    BatchLink("account_stat_value", "atomic_stat_batch_log_id"),
    BatchLink("account_stat_value", "batch_log_id", "unlink"),
    BatchLink("execution_event", "batch_log_id", "unlink"),
]

# The namespaces that keep fact tables of their own, and the value types whose batch id may
# be null there; in the namespace named None, that holds for every namespace.
NAMESPACES = ("stat", "financial", "generic", "partner")
NULLABLE_BATCH_IDS: dict[str | None, tuple[str, ...]] = {
    None: ("decimal1602",),
    "stat": ("decimal1602", "bigint", "nchar100", "date", "bit"),
}
