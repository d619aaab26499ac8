"""Round-trip tests that decode training shard files back to the original texts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from snapwatch.llm import queries
from snapwatch.llm.feistel import Permutation
from snapwatch.llm.shards import Layout, read_sequences, write_training_shards
from snapwatch.llm.vocabulary import Encoder, Vocabulary
from tests.llm.support import DOCS_SCHEMA, prose, table, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return Vocabulary(queries.VOCABULARY_FILE)


def read_shard_texts(uri: str, vocabulary: Vocabulary) -> list[str]:
    layout = Layout.of(uri)
    sequences = np.stack(list(read_sequences(uri)))
    slots = Permutation(layout.n_sequences, layout.key).forward(
        np.arange(layout.n_sequences)
    )
    tokens = sequences[slots].ravel()
    assert (tokens[layout.n_tokens - 1 :] == layout.end_of_text).all()
    doc_ends = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    decode = vocabulary.encoding().decode
    return [decode(ids[:-1].tolist()) for ids in np.split(tokens, doc_ends + 1)[:-1]]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, key=-5)
    values = np.arange(size)
    slots = permutation.forward(values)
    assert (np.sort(slots) == values).all() and (
        permutation.inverse(slots) == values
    ).all()


def test_different_keys_give_uncorrelated_permutations_of_large_ranges():
    values = np.arange(20_000)
    first, second = (Permutation(10**13, key).forward(values) for key in (0, 1))
    correlations = np.corrcoef([values, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_edge_case_rows_round_trip_through_shards(spark, vocabulary, tmp_path):
    rng = random.Random(7)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "é\U0001f9ea\r\n\0",
        " " * 70_000,
        prose(rng, 12_000),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    rows += [(9, prose(rng, rng.randrange(40))) for _ in range(60)]
    rows += rows[-2:]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    shard_dir = tmp_path / "some shards"
    index = sorted(
        write_training_shards(
            docs, str(shard_dir), vocabulary, 64, 100, key=3
        ).collect()
    )
    assert read_shard_texts(shard_dir.as_uri(), vocabulary) == [
        text or "" for _, text in rows
    ]

    _, offsets = Encoder(vocabulary).encode(pa.array(text for _, text in rows))
    token_to_row = np.repeat(range(len(rows)), np.diff(offsets)).tolist()
    sequences = list(read_sequences(shard_dir.as_uri()))
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row, sequence in zip(index, sequences):
        assert (
            np.fromfile(shard_dir / row.file, "<u2", 64, offset=row.byte_offset)
            == sequence
        ).all()
        row_indices = token_to_row[64 * row.sequence :][:64]
        assert (row.n_tokens, row.doc_ids) == (
            len(row_indices),
            [rows[i][0] for i in dict.fromkeys(row_indices)],
        )
    assert np.array_equal(
        list(read_sequences(shard_dir.as_uri(), first_slot=199)), sequences[199:]
    )

    write_training_shards(
        docs.coalesce(1), f"{tmp_path}/again", vocabulary, 64, 100, key=3
    )
    for shard in shard_dir.glob("*.bin"):
        assert shard.read_bytes() == (tmp_path / "again" / shard.name).read_bytes()
    with pytest.raises(FileExistsError):
        write_training_shards(docs, str(shard_dir), vocabulary)


def test_encoder_matches_whole_text_tokenization(vocabulary):
    rng = random.Random(8)
    fragments = [*"   \n\t\x1c\x85\xa0\u1680\u2003\u3000aé語7.'\U0001f9ea", "'s", "the"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts.append(prose(rng, 30_000).replace("7 ", "7.  \n "))
    encoder = Encoder(vocabulary)
    reference_encode = vocabulary.encoding().encode_ordinary
    for batch in (texts[:100], texts, texts[:1]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*reference_encode(text), vocabulary.end_of_text] for text in batch
        ]


def test_empty_input_writes_no_sequences(spark, vocabulary, tmp_path):
    assert (
        write_training_shards(
            table(spark, DOCS_SCHEMA), str(tmp_path), vocabulary
        ).collect()
        == []
    )
    assert list(read_sequences(tmp_path.as_uri())) == []


def test_token_shards_query_writes_every_sample_document(spark, vocabulary, sample_dir):
    shard_dir = queries.token_shards(spark, sample_dir).first().folder
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    assert read_shard_texts(Path(shard_dir).as_uri(), vocabulary) == [
        doc.text for doc in docs
    ]
