"""Test partition sizing during compaction."""

from tests.samples import create_core_df, make_line_item
from tillhouse.plans.compaction import compact_by_month


def test_advisory_partition_size_is_bounded_for_large_tables(
    spark, warehouse, monkeypatch
):
    def draft_spy(*args):
        sizes.append(
            int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        )
        return original_draft(*args)

    core_df = create_core_df(spark, [make_line_item()])
    sizes = []
    original_draft = warehouse.core.draft
    warehouse.core.append(core_df)
    monkeypatch.setattr(warehouse.core, "draft", draft_spy)
    monkeypatch.setattr(type(core_df), "count", lambda df: 10**9)
    assert compact_by_month(warehouse.core) == 1
    assert max(sizes) <= 128 * 1024 * 1024
