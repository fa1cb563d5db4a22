"""SentencePiece encoding and decoding with a table of distinct chunks.

Spaces become the marker U+2581, and no piece of the vocabulary crosses from a
character into a following marker. A text is therefore cut in front of its markers,
every distinct chunk is segmented once, and the ids are joined again by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.rows import column, packed, unpacked

MARKER = "▁"
_CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


def crossing_pieces(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Pieces that go on from another character into a marker; the method needs none."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [p for p in pieces if re.search(f"[^{MARKER}]{MARKER}", p)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; the table holds at most ``max_chunks`` distinct chunks."""

    def __init__(self, model: bytes, max_chunks: int = 50_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.max_chunks = max_chunks
        self.table: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers, without begin and end."""
        chunks = _CHUNK.findall(" " + text) if text else []
        table = self.table
        fresh = list(set(chunks).difference(table))
        if fresh:
            if len(table) + len(fresh) > self.max_chunks:
                table.clear()
                fresh = list(set(chunks))
            # The model puts a marker in front itself, in place of the chunk's first.
            for chunk, ids in zip(fresh, self._segment(fresh)):
                table[chunk] = ids
        return b"".join([table[chunk] for chunk in chunks])

    def _segment(self, chunks: list[str]) -> Iterator[bytes]:
        lone = self.model.piece_to_id(MARKER)
        for chunk in chunks:
            ids = self.model.encode(chunk[1:]) if len(chunk) > 1 else [lone]
            yield b"".join(i.to_bytes(4, "little") for i in ids)


def encode_and_decode(
    df: DataFrame, text: str = "text", model_path: str | None = None
) -> DataFrame:
    """Each row with ``piece_ids`` and ``decoded_text``.

    ``piece_ids`` holds begin id, pieces and end id as little-endian unsigned 32-bit
    integers. The model file, by default piece_bpe_32k.model in the folder named by
    TOKENIZER_DIR, is read where the job is planned and travels with the tasks.

    Null and empty texts have the begin and end ids only. Rows are independent: order,
    repeats and hot keys don't matter. Input columns named like a result are replaced.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    crossing = crossing_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    if crossing:
        raise ValueError(f"pieces cross white space, so chunks aren't independent: {crossing[:5]}")

    @F.pandas_udf("piece_ids binary, decoded_text string")
    def codec(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(model)
        begin, end = (
            i.to_bytes(4, "little") for i in (encoder.model.bos_id(), encoder.model.eos_id())
        )
        # A few hundred texts at a time, as ids take more memory than their text.
        for texts in (batch[at : at + 200] for batch in batches for at in range(0, len(batch), 200)):
            ids = [begin + encoder.encode(t or "") + end for t in texts]
            yield pd.DataFrame({
                "piece_ids": ids,
                "decoded_text": [encoder.model.decode(memoryview(i).cast("I").tolist()) for i in ids],
            })

    coded = packed(df, coded=codec(column(text))).select("row", "coded.*")
    return unpacked(coded, df.columns, "piece_ids", "decoded_text")
