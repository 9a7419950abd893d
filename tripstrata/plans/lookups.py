"""Load a delivery of lookup files, validating each file independently."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tripstrata.dictionary import LOADED, REFUSED
from tripstrata.schemas import LOOKUP_SCHEMAS
from tripstrata.session import run_concurrently
from tripstrata.sources.literals import create_local_df
from tripstrata.sources.lookups import (
    HeaderError,
    union_lookups,
    lookup_path,
    read_lookup,
)
from tripstrata.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_lookup_delivery(warehouse: Warehouse, folder: str) -> dict[str, str]:
    """Overwrite each lookup table from its file in ``folder``; return ``loaded`` or ``refused`` for each.

    A file with an invalid header is rejected entirely and its table is left unchanged. The next build
    validates each loaded table before deriving a dimension from it.
    """

    def load_lookup(name: str) -> str:
        try:
            lookup_df = read_lookup(
                warehouse.spark, lookup_path(folder, name), LOOKUP_SCHEMAS[name]
            )
        except HeaderError as error:
            log.error("refused: %s", error)
            return REFUSED
        warehouse.table(name).overwrite(lookup_df)
        return LOADED

    statuses = run_concurrently(
        warehouse.spark, [partial(load_lookup, name) for name in LOOKUP_SCHEMAS]
    )
    return dict(zip(LOOKUP_SCHEMAS, statuses, strict=True))


def read_lookups_with_status(
    warehouse: Warehouse, statuses: dict[str, str]
) -> DataFrame:
    """Return every stored lookup row with its file's load ``status`` from the latest delivery."""
    lookups_df = union_lookups(
        {name: warehouse.read_or_empty(name) for name in statuses}
    )
    status_df = create_local_df(
        warehouse.spark, statuses.items(), "lookup_name string, status string"
    )
    name_col, code_col, *label_cols = lookups_df.columns
    return lookups_df.join(status_df, name_col).select(
        name_col, code_col, "status", *label_cols
    )
