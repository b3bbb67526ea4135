"""Test bit-packed token shards with round trips and against the tokenizers library."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewright.llm import queries
from pricewright.llm.corpus import resolve_tokenizer_path
from pricewright.llm.shard_format import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from pricewright.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_tables_dir


def expected_token_stream(name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    rows = sorted(rows, key=lambda row: row[0])
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


def test_required_bit_width_is_minimal():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_big_integer_arithmetic(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 42), 2**width - 1
    )
    packed = pack_bits(ids, width)
    assert packed == sum(
        int(value) << width * i for i, value in enumerate(ids)
    ).to_bytes(6 * width, "little")
    assert unpack_bits(packed, width)[:43].tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids + 1, width)


def test_random_access_reads_only_required_blocks():
    class CountingFile(io.BytesIO):
        served = 0

        def read(self, size):
            self.served += size
            return super().read(size)

    ids = np.random.default_rng(0).integers(0, 2**17, 10 * IDS_PER_BLOCK + 5)
    file = CountingFile()
    writer = ShardWriter(file, 17)
    writer.add(np.array([3, 8]), np.array([10, 5000]), ids[:5010])
    writer.add(np.array([9]), np.array([len(ids) - 5010]), ids[5010:])
    writer.finish()
    shard = ShardReader(file)
    for start, stop in [
        (0, 0),
        (0, 1),
        (IDS_PER_BLOCK - 1, IDS_PER_BLOCK + 1),
        (len(ids) - 7, len(ids)),
        (len(ids),) * 2,
    ]:
        file.served = 0
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()
        assert file.served <= 2 * IDS_PER_BLOCK * 17 // 8
    assert shard.document(8).tolist() == ids[10:5010].tolist()
    with pytest.raises(KeyError):
        shard.document(4)
    with pytest.raises(ValueError, match="no complete token shard"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


@pytest.mark.parametrize("name", [queries.SHARD_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(30_000)),
        *generate_random_words(40),
    ]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)] + [
        (2**62, "twice")
    ] * 2
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    output_dir = tmp_path / "token shards"
    manifest_df = write_token_shards(
        docs_df, resolve_tokenizer_path(name), str(output_dir), shard_tokens=8
    )
    expected = expected_token_stream(name, rows)
    assert_rows(read_token_shards(spark, str(output_dir)), expected)

    shards = [
        ShardReader(io.BytesIO(path.read_bytes()))
        for path in sorted(output_dir.glob("*.bin"))
    ]
    assert len(shards) == manifest_df.count() > 8
    assert {shard.width for shard in shards} == {16}
    stream = np.concatenate([shard.ids(0, shard.n_ids) for shard in shards])
    assert stream.tolist() == [token for *_, ids in expected for token in ids]


def test_handles_null_ids_and_empty_input_and_rejects_existing_output(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.SHARD_TOKENIZER)
    write_token_shards(
        make_documents_df(spark, [(0, "named"), (None, None)]),
        tokenizer_path,
        f"{tmp_path}/some",
    )
    first_row = read_token_shards(spark, f"{tmp_path}/some").orderBy("start").first()
    assert first_row.doc_id < 0 and first_row.ids == [0]
    write_token_shards(make_documents_df(spark, []), tokenizer_path, f"{tmp_path}/none")
    assert read_token_shards(spark, f"{tmp_path}/none").count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, []), tokenizer_path, f"{tmp_path}/some"
        )


def test_sample_corpus_checksums_match_tokenizers_library(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    expected = expected_token_stream(queries.SHARD_TOKENIZER, rows)
    checksums = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *index_entry, ids in expected
    ]
    assert_rows(
        queries.token_shard_checksums(spark, sample_tables_dir("sf0.01")), checksums
    )
