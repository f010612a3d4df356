"""Token counts of whole texts by looking up their pre-tokens' lengths."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import in_chunks, table, text_bytes, texts_of

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: Pre-tokens in the broadcast table, and their longest in characters; both bound its size.
FREQUENT = 50_000
FREQUENT_CHARACTERS = 32
#: Texts that the table is chosen from, and the characters looked at in each. Counts don't depend on them.
SAMPLE_TEXTS = 4_000
SAMPLE_CHARACTERS = 4_096
#: Pre-tokens that a task remembers beyond that table.
CACHE_ENTRIES = 500_000
CHUNK_BYTES = 16 << 20
MARK = "▁"

spaced = re.compile(" +[^ ]*").findall


def pre_tokens(text: str) -> list[str]:
    """Parts of a text that the model encodes independently, each without its first space.

    The model puts a space before the text, writes spaces as marks, and has no piece with a
    mark after another character; so a part is a run of spaces with what follows it.
    """
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in spaced(" " + text)]
    return text.split(" ")


class Lengths(dict):
    """Token counts of pre-tokens; those not seen before are encoded and remembered."""

    def __init__(self, known: dict[str, int], model: bytes) -> None:
        super().__init__(known)
        self.known = known
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, part: str) -> int:
        length = len(self.model.encode(part)) if part else 1  # nothing but its space
        self[part] = length
        return length

    def trim(self) -> None:
        """Forget the pre-tokens beyond the broadcast table once they are too many."""
        if len(self) > len(self.known) + CACHE_ENTRIES:
            self.clear()
            self.update(self.known)


def frequent_pre_tokens(texts: DataFrame, count: int = FREQUENT) -> list[str]:
    """The pre-tokens seen more than once in a few texts, the most frequent ones first.

    It looks at the starts of the first SAMPLE_TEXTS texts that Spark finds, so it reads
    few files and brings a bounded amount to the driver, however large the corpus is.
    """
    sample = texts.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(SAMPLE_TEXTS).toArrow()
    seen: Counter[str] = Counter()
    for text in text_bytes(sample["text"].combine_chunks()):
        seen.update(pre_tokens(text.decode()))
    return [part for part, n in seen.most_common(count) if n > 1 and len(part) <= FREQUENT_CHARACTERS]


def token_counts(docs: DataFrame, tokenizer_folder: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, without begin, end or added special tokens.

    Rows out: (doc_id, n_bytes, n_tokens, over_limit). A null text counts as empty, which
    has no tokens. Lengths of frequent pre-tokens come from a broadcast table of bounded
    size, chosen from a small sample of texts; each task encodes others once and remembers
    them. The table only saves time: counts are exact whatever it holds, and no pre-token
    is shuffled.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    texts = texts_of(docs)
    lengths = Lengths({}, model)
    known = {part: lengths[part] for part in frequent_pre_tokens(texts)}
    shared = docs.sparkSession.sparkContext.broadcast((known, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(*shared.value)
        for chunk in in_chunks(batches, CHUNK_BYTES):
            texts = text_bytes(chunk["text"])
            tokens = [sum(map(lengths.__getitem__, pre_tokens(text.decode()))) for text in texts]
            lengths.trim()
            yield pa.record_batch({"doc_id": chunk["doc_id"].combine_chunks(), "n_bytes": pa.array(list(map(len, texts)), pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens])})

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return token_counts(table(spark, folder, "documents"))
