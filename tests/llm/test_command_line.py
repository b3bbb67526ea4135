import pytest

from pricewright.llm.__main__ import main
from pricewright.llm.token_shards import read_token_shards
from tests.support import assert_same_rows, sample_tables_dir


def test_job_writes_result_and_requested_shards_and_refuses_to_overwrite(
    spark, tmp_path
):
    result_path = f"{tmp_path}/result"
    shards_path = f"{tmp_path}/shards"
    args = ["token-shard-checksums", sample_tables_dir("sf0.001"), result_path]
    main([*args, "--shards", shards_path])
    assert_same_rows(
        spark.read.parquet(result_path).drop("ids_crc32"),
        read_token_shards(spark, shards_path).drop("ids"),
    )
    with pytest.raises(SystemExit):
        main(args)
