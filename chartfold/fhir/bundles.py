"""Paginate Patient documents into numbered FHIR Bundles for an API to serve or load.

Documents are embedded by string concatenation, which preserves their JSON text exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.operators.ordering import with_global_row_number

DEFAULT_PAGE_SIZE = 100

_BUNDLE_TEMPLATE = '{"resourceType":"Bundle","id":"%d","type":"%s","entry":[%s]}'
_REQUEST_TEMPLATE = '"request":{"method":"%s","url":"Patient/%d"}'


def _paginate_bundles(
    df: DataFrame, bundle_type: str, entry_members: Column, page_size: int
) -> DataFrame:
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    entries_df = with_global_row_number(
        df.select("patient_id", "json"), ["patient_id"]
    ).select(
        F.expr(f"(position - 1) DIV {page_size} + 1 AS page_no"),
        "patient_id",
        F.concat(F.lit("{"), entry_members, F.lit("}")).alias("entry"),
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("patient_id", "entry"))).entry
    return entries_df.groupBy("page_no").agg(
        F.min("patient_id").alias("first_id"),
        F.max("patient_id").alias("last_id"),
        F.count("*").cast("int").alias("entry_count"),
        F.format_string(
            _BUNDLE_TEMPLATE,
            "page_no",
            F.lit(bundle_type),
            F.array_join(sorted_entries, ","),
        ).alias("json"),
    )


def _resource_member() -> Column:
    return F.concat(F.lit('"resource":'), "json")


def build_collection_bundles(
    documents_df: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate documents into collection Bundles by ascending ``patient_id``. Only the last page may be partial."""
    return _paginate_bundles(documents_df, "collection", _resource_member(), page_size)


def build_transaction_bundles(
    changes_df: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate changes into transaction Bundles, using DELETE where ``json`` is null and PUT otherwise.

    Both methods are idempotent and each person appears in only one page, so pages can be retried in any order.
    """
    request = F.format_string(
        _REQUEST_TEMPLATE,
        F.when(F.isnull("json"), "DELETE").otherwise("PUT"),
        "patient_id",
    )
    return _paginate_bundles(
        changes_df,
        "transaction",
        F.concat_ws(",", _resource_member(), request),
        page_size,
    )
