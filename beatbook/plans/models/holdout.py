"""Split reports into a historical training set and a recent test set."""

from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns
from beatbook.operators.joins import join_lookup
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import select_typed_columns
from beatbook.sources.scratch import materialize


def split_train_test(data: DataFolder, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return the archive as the training set and the current extract as the test set.

    Reports whose ``dr_no`` also appears in the archive are excluded from the test set.
    """
    extracts = data.extracts()
    is_archive = "source_extract = 'archive'"
    overlap_flags = extracts.groupBy("dr_no").agg(
        *to_aliased_columns(in_both=f"max({is_archive}) > min({is_archive})")
    )
    overlap_keys = materialize(overlap_flags.filter("in_both").select("dr_no"))
    test_df = join_lookup(
        extracts.filter(f"NOT {is_archive}"), overlap_keys, ["dr_no"], "left_anti"
    )
    train_df = select_typed_columns(extracts.filter(is_archive), columns)
    return train_df, select_typed_columns(test_df, ["dr_no", *columns])
