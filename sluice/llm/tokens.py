"""Token ids of whole texts, made in Arrow batches with a file of the ``tokenizers`` library.

The vocabularies split text at white space before anything else, so a text's ids
are its words' ids in a row.  Each task keeps the ids of words it has met, which
turns most of the work into dictionary look-ups.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words, and parts of words, whose ids a worker remembers; beyond that it forgets those not met lately.
KNOWN_WORDS = 400_000
#: Latin letters and signs end here; below, letters neither combine nor change case by their neighbours.
LATIN = 0x180


def _memory() -> dict:
    """A dictionary that lasts as long as the Python worker, across its tasks."""
    return sys.modules.setdefault("_worker_memory", ModuleType("_worker_memory")).__dict__


def _latin_parts(path: str) -> re.Pattern | None:
    """How the tokenizer splits a lower-cased printable Latin word, if it lower-cases and splits by one pattern."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in split] != ["Split", "ByteLevel"]:
        return None
    if not (split[0]["invert"] and split[0]["behavior"] == "Removed" and "Regex" in split[0]["pattern"]) or split[1]["add_prefix_space"]:
        return None
    kind = lambda k: "".join(c for c in map(chr, range(128, LATIN)) if unicodedata.category(c)[0] == k)
    return re.compile(split[0]["pattern"]["Regex"].replace(r"\p{L}", "a-z" + kind("L")).replace(r"\p{N}", "0-9" + kind("N")))


class _Known(dict):
    """Ids by word.  A missing word is looked up among those met earlier, then worked out."""

    def __init__(self, work_out: Callable[[bytes], bytes]):
        super().__init__()
        self.work_out = work_out
        self.earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.work_out(word)
        if len(self) >= KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of UTF-8 texts as little-endian unsigned 16-bit arrays; a word is tokenized when first met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path}: ids do not fit into 16 bits")
        self.merges = self.tokenizer.model  # each access to the attribute makes a new object
        names = ByteLevel(add_prefix_space=False, use_regex=False)
        self.names = {c: names.pre_tokenize_str(chr(c))[0][0] for c in range(161, LATIN)}  # how the vocabulary writes these letters
        self.known, self.known_parts = _Known(self._word), {}
        self.parts = _latin_parts(path)
        self.plain = re.compile("[%s]+" % "".join(re.escape(chr(c)) for c in range(33, LATIN) if chr(c).isprintable() and c != 0x130))

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """The worker's tokenizer for ``path``, with what it has learnt in earlier tasks."""
        memory = _memory()
        if path not in memory:
            memory[path] = cls(path)
        return memory[path]

    def _word(self, word: bytes) -> bytes:
        """Plain Latin words go straight to the vocabulary's merges, part by part; others through the whole tokenizer."""
        text = word.decode("utf-8", "replace")
        if self.parts is None or b"<|" in word or not self.plain.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}H", *ids)
        out, known = b"", self.known_parts
        for part in self.parts.findall(text.lower()):
            ids = known.get(part)
            if ids is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                found = self.merges.tokenize(part if part.isascii() else part.translate(self.names))
                ids = known[part] = struct.pack(f"<{len(found)}H", *[t.id for t in found])
            out += ids
        return out

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.known.__getitem__, text.split()))  # bytes split at the six ASCII white-space characters only


def tokenized(docs: DataFrame, tokenizer: str, keep: list[str], end_id: int = 1) -> DataFrame:
    """``keep`` columns of ``docs``, ``ids`` (binary, 16-bit little-endian) and ``n_tokens``.

    ``end_id`` follows every document; a NULL or empty text has that id alone.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokenizer.shared(tokenizer)
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.large_binary())
            for at in range(0, len(texts), 256):
                part = texts.slice(at, 256)
                ids = [coder.ids(t.as_buffer().to_pybytes() if t.is_valid else b"") + end for t in part]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(at, 256) for k in range(len(keep))],
                     pa.array(ids, pa.binary()), pa.array([len(x) // 2 for x in ids], pa.int64())],
                    [*keep, "ids", "n_tokens"])

    return docs.select(*keep, "text").mapInArrow(run, f"{schema}, ids binary, n_tokens long")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)
