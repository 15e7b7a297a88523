"""Write and read a tokenised corpus as range-coded blocks, sorted by document id.

Each block is one row in a Parquet file, so Spark can commit safely on any file system and
parallelise reads. The row also stores the block's position and its documents' ids and lengths,
which can be read without decoding. A *shard* is one range of document ids, written by one task.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from seatwise.llm.pretokens import PieceCache, encode_by_piece
from seatwise.llm.ragged import Ragged
from seatwise.llm.range_coder import CorruptBlock, decode_block, encode_block
from seatwise.llm.tasks import doc_id, iter_text_chunks, map_batches, text_or_empty
from seatwise.llm.vocabulary import TokenizerFile

_BLOCK_COLUMNS = {
    "shard": "bigint",
    "start_in_shard": "bigint",
    "n_tokens": "bigint",
    "doc_ids": "array<bigint>",
    "lengths": "array<bigint>",
    "block": "binary",
}
_BLOCK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _BLOCK_COLUMNS.items()
)


class LibraryEncoder:
    """Encodes texts with ``tokenizers``, without adding special tokens, truncation or padding.

    A plain byte-level tokenizer encodes each pre-token independently, so pre-tokens are cached and
    the library is only called on cache misses. Texts that contain an added token are encoded whole,
    as are all texts for any other kind of tokenizer.
    """

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        pre_tokenizer = self._library.pre_tokenizer
        self._piecewise = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._library.normalizer is None
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        # Byte-level models map each byte to a printable character. Code points above 255 represent
        # the non-printable bytes, in order.
        code_points = np.sort(list(map(ord, pre_tokenizers.ByteLevel.alphabet())))
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[~np.isin(self._spelling, code_points)] = code_points[
            code_points > 255
        ]
        self._memo = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        mapped_text = self._spelling[pieces.values].tobytes().decode("utf-16-le")
        tokenize = self._library.model.tokenize
        words = (
            mapped_text[start:stop] for start, stop in pairwise(pieces.offsets.tolist())
        )
        return Ragged.from_rows(
            [[token.id for token in tokenize(w)] for w in words], np.uint32
        )

    def _encode_whole(self, texts: Ragged) -> Ragged:
        strings = (str(text, "utf-8", "replace") for text in texts)
        ids = [
            self._library.encode(text, add_special_tokens=False).ids for text in strings
        ]
        return Ragged.from_rows(ids, np.uint32)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids for each text in a non-empty batch."""
        if not self._piecewise:
            return self._encode_whole(texts)
        ids = encode_by_piece(texts, self._memo.encode)
        has_added_token = np.array(
            [any(map(text.tobytes().__contains__, self._added)) for text in texts]
        )
        if not has_added_token.any():
            return ids
        fallback_ids = self._encode_whole(
            texts.take(np.flatnonzero(has_added_token))
        ).to_binary()
        return Ragged.from_binary(
            pc.replace_with_mask(ids.to_binary(), has_added_token, fallback_ids),
            np.uint32,
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    block_bytes: int = 4 << 20,
) -> None:
    """Encode each row with a ``tokenizers`` file, append ``eos_id``, and write to ``output_dir``.

    ``output_dir`` must not exist yet. A block holds whole documents with about ``block_bytes`` of
    text. A null text is treated as empty and produces only the EOS id. Rows with a null id sort
    first, and rows with duplicate ids are all written, ordered by text hash.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for rows, texts in iter_text_chunks(batches, block_bytes):
            encoded = tokenizer_file.load(LibraryEncoder).encode(texts)
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            doc_index = rows["doc_id"], encoded.lengths + 1
            index_arrays = [
                pa.ListArray.from_arrays([0, len(texts)], column)
                for column in doc_index
            ]
            row = [[shard], [start], [len(ids)], *index_arrays, [encode_block(ids)]]
            yield pa.record_batch(row, list(_BLOCK_COLUMNS))
            start += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    partitioned_docs = docs.select(doc_id(), text_or_empty()).repartitionByRange(
        *sort_keys
    )
    blocks = map_batches(
        partitioned_docs.sortWithinPartitions(*sort_keys), compress, _BLOCK_SCHEMA
    )
    # Rows are megabytes each, so Parquet must check the page size after every row.
    options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary#block": "false",
    }
    blocks.write.options(**options).parquet(output_dir, compression="uncompressed")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Ids are packed as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(input_dir)
    # This collects only one row per write task.
    shard_sizes = dict(sorted(blocks.groupBy("shard").sum("n_tokens").collect()))
    shard_offsets = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, _, doc_ids, lengths, block in zip(*batch.columns):
                ids = Ragged.from_lengths(
                    decode_block(block.as_py()), lengths.values.to_numpy()
                )
                if ids.offsets[-1] != len(ids.values):
                    raise CorruptBlock(
                        "the documents' lengths do not add up to the block's"
                    )
                starts = shard_offsets[shard.as_py()] + start.as_py() + ids.offsets[:-1]
                columns = [doc_ids.values, starts, ids.lengths, ids.to_binary()]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return map_batches(
        blocks, decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
