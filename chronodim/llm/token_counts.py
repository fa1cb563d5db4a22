"""Token counts kept in a cache, so that no text is encoded twice.

The cache is a Parquet table of counts by the digest of a text and the digest of the
tokenizer's file. Rows look their text's digest up; only distinct texts without a count are
encoded, and their counts are appended for later runs. Another version of the tokenizer has
another digest, so its counts never mix with older ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronodim.llm.rows import column, unpacked
from chronodim.session import new_work_dir
from chronodim.sources.tables import write_table

# Places where a byte-level tokenizer always cuts: before a single space that ends a word,
# and between an ASCII letter and the punctuation after it.
_CUT = re.compile(r"(?<=[!-~])(?= (?!\s))|(?<=[A-Za-z])(?=[,.;:!?)\n])")
_CACHE_COLUMNS = "text_sha256 binary, n_tokens long"
# Texts that make up more than this share of all rows are looked up without a shuffle.
_COMMON = 0.001


def cuts_into_words(tokenizer: Tokenizer) -> bool:
    """Whether parts between cuts are encoded alone as they are within their text."""
    setup = json.loads(tokenizer.to_str())
    split = setup["pre_tokenizer"] or {}
    return (
        setup["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and all(
            len(_CUT.split(t["content"])) == 1 and not (t["lstrip"] or t["rstrip"] or t["single_word"])
            for t in setup["added_tokens"]
        )
    )


class TokenCounter:
    """Counts tokens, encoding each of up to ``max_words`` remembered words once."""

    def __init__(self, file: bytes, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = cuts_into_words(self.tokenizer)
        self.max_words = max_words
        self.words: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._encode(texts)
        parts = [_CUT.split(text) for text in texts]
        if len(self.words) > self.max_words:
            self.words.clear()
        new = list({word for words in parts for word in words if word not in self.words})
        self.words.update(zip(new, self._encode(new)))
        return [sum(map(self.words.__getitem__, words)) for words in parts]


def _encoded(texts: DataFrame, file: bytes) -> DataFrame:
    """The count of each text, beside its digest."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        counter = TokenCounter(file)
        for batch in (b[at : at + 200] for b in batches for at in range(0, len(b), 200)):
            yield pd.DataFrame({"text_sha256": batch["text_sha256"], "n_tokens": counter.count(list(batch["text"]))})

    return texts.select("text_sha256", "text").mapInPandas(encode, _CACHE_COLUMNS)


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    cache: str | None = None,
    text: str = "text",
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Each row with ``n_bytes`` and ``n_tokens`` in place of its text.

    Tokens are those the ``tokenizers`` library gives for the tokenizer's JSON file, without
    begin, end or other added tokens; special tokens written out in a text count as one.

    ``cache`` is the folder of the stored counts, by default a new one for this run. Runs may
    share it: each adds files, and a text that two runs counted at once is stored twice
    with the same count. The tokenizer's file is read where the job is planned.

    Null counts as empty: no bytes, no tokens. Repeated texts are encoded once, and a text
    that fills much of the table isn't gathered in one task. An empty table stays empty.
    Input columns named like a result are replaced.
    """
    spark = df.sparkSession
    with open(tokenizer_path, "rb") as source:
        file = source.read()
    folder = new_work_dir(spark, "token-counts")
    stored = f"{cache or folder + '/cache'}/{hashlib.sha256(file).hexdigest()}"
    spark.createDataFrame([], _CACHE_COLUMNS).write.mode("ignore").parquet(stored)

    content = F.coalesce(column(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("text_sha256")
    others = [c for c in df.columns if c != text]
    kept = F.struct(*map(column, others)) if others else F.struct(F.lit(0).alias("none"))
    write_table(df.select(kept.alias("row"), digest, F.octet_length(content).cast("long").alias("n_bytes")), f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    write_table(rows.groupBy("text_sha256").agg(F.count("*").alias("copies")), f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")

    write_table(
        digests.select("text_sha256").join(spark.read.parquet(stored), "text_sha256", "left_anti"), f"{folder}/missing"
    )
    missing = spark.read.parquet(f"{folder}/missing")
    texts = df.select(digest, content.alias("text"))
    few = missing.count() <= max_broadcast_rows
    if few:  # then no other text needs to move
        texts = texts.join(F.broadcast(missing), "text_sha256", "left_semi")
    texts = texts.groupBy("text_sha256").agg(F.first("text").alias("text"))
    if not few:
        texts = texts.join(missing, "text_sha256", "left_semi")
    write_table(_encoded(texts, file), stored, "append")

    counts = spark.read.parquet(stored).groupBy("text_sha256").agg(F.max("n_tokens").alias("n_tokens"))
    # At most 1 / _COMMON texts can make up such a share.
    common = digests.where(F.col("copies") > rows.count() * _COMMON).join(counts, "text_sha256").drop("copies")
    counted = rows.join(F.broadcast(common), "text_sha256").unionByName(
        rows.join(F.broadcast(common), "text_sha256", "left_anti").join(counts, "text_sha256")
    )
    return unpacked(counted, others, "n_bytes", "n_tokens")
