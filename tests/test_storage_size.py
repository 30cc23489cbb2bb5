"""Test that compression keeps CSV exports and tables small without losing rows."""

from pathlib import Path

from martwright.sources.exports import Exports
from martwright.sources.folders import TableFolder
from martwright.sources.schemas import WAREHOUSE_INPUTS
from tests.support import assert_same_rows, settings


def data_bytes(folder):
    return sum(path.stat().st_size for path in Path(folder).rglob("part-*"))


def test_csv_export_is_less_than_twice_the_source_size(spark, market_dir, tmp_path):
    exports = Exports(spark, market_dir)
    source_bytes = sum(
        Path(exports.path(name)).stat().st_size for name in WAREHOUSE_INPUTS
    )
    assert data_bytes(exports.to_csv(str(tmp_path)).folder) < 2 * source_bytes


def test_compressed_and_uncompressed_exports_have_same_rows(spark, shop_dir, tmp_path):
    exports = Exports(spark, shop_dir)
    compressed = exports.to_csv(f"{tmp_path}/compressed").warehouse_inputs()
    uncompressed = exports.to_csv(
        f"{tmp_path}/plain", compress=False
    ).warehouse_inputs()
    for name in WAREHOUSE_INPUTS:
        assert_same_rows(compressed[name].collect(), uncompressed[name].collect())


def test_default_codec_compresses_ids_better_than_snappy_override(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    ids_df = spark.range(0, 20_000, 1, 2).selectExpr("md5(string(id)) AS order_id")
    default_codec_df = folder.store("tight", ids_df)
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        snappy_df = folder.store("named", ids_df)
    assert data_bytes(folder.path("tight")) < 0.7 * data_bytes(folder.path("named"))
    assert_same_rows(default_codec_df.collect(), snappy_df.collect())
