"""Broadcast a tokenizer file so that executors do not need a local copy."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from seatwise.frames import MAX_BROADCAST_BYTES

Loaded = TypeVar("Loaded")

# Python workers are reused across tasks. Each caches its most recently used tokenizer.
_tokenizer_cache: dict[tuple[str, Callable], object] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A broadcast copy of a tokenizer file, with the digest of its content."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        if len(content) > MAX_BROADCAST_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        self.digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def load(self, parse: Callable[[bytes], Loaded]) -> Loaded:
        """Parse the file inside a task, caching the result per worker."""
        key = self.digest, parse
        if key not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[key] = parse(self._content.value)
        return _tokenizer_cache[key]
