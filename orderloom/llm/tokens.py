"""Tokenize documents into sequences of token ids using a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.words import batch_texts, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before BPE merges; the published rank files were built with it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode long texts in chunks, since a very long run of one character would overflow the encoder's stack. Chunks end
# on a word boundary, which leaves the tokens unchanged, unless an entire chunk contains no such boundary.
_CHUNK_PATTERN = re.compile(r".{1,65536}(?:\Z|(?<=\S)(?=[ \n]))|.{1,65536}", re.DOTALL)

_SEQUENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "n_tokens": pa.int32(),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary mapping tokens to their merge `ranks`. The id after the last rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file, by default from the TOKENIZER_DIR directory. Executors do not need the file."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        return len(self.ranks)

    @property
    def dtype(self) -> str:
        """The storage dtype of token ids, for use with `numpy.frombuffer`."""
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Tokenize each full text, append the end-of-text token, and split into sequences of at most `max_length` tokens.

    Returns doc_id, `piece` (zero-based), `n_tokens` and `tokens`, the ids packed as bytes of `vocabulary.dtype`. A null
    or empty text yields only the end-of-text token. Special-token strings are encoded as ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in batch_texts(batch.column(1)):
                rows = []
                for text, doc_id in zip(texts, doc_ids, strict=False):
                    chunks = _CHUNK_PATTERN.findall(text.decode(errors="replace"))
                    encoded = [
                        encoding.encode_to_numpy(chunk, disallowed_special=())
                        for chunk in chunks
                    ]
                    token_ids = np.concatenate(
                        [*encoded, [vocabulary.end_of_text]]
                    ).astype(vocabulary.dtype)
                    sequences = (
                        token_ids[start : start + max_length]
                        for start in range(0, len(token_ids), max_length)
                    )
                    rows += [
                        (doc_id, i, len(sequence), sequence.tobytes())
                        for i, sequence in enumerate(sequences)
                    ]
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_SEQUENCE_SCHEMA
                )

    return docs.select(F.col("doc_id").cast("long"), encode_utf8("text")).mapInArrow(
        encode, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
