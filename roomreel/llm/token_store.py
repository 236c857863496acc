"""Store a corpus as files of raw token ids, with an index for constant-time document lookup.

    manifest.json    the token id dtype, and the name and size of each shard and index partition
    <shard>.ids      the concatenated token ids of the shard's documents, sorted by doc_id
    <shard>.keys     the doc_id of each document in the shard
    <part>.index     the pilots of a minimal perfect hash over the partition's keys, then one `ENTRY_DTYPE` per slot

All numbers are little-endian. Tasks write the files directly, using a unique name per attempt. The manifest is
written last and lists only completed attempts, so a lost executor leaves at most an orphaned file.
The folder must be on a file system that both Spark and pyarrow can access.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from roomreel.llm import arrays, perfect_hash, tasks
from roomreel.llm.corpus import select_texts
from roomreel.llm.perfect_hash import PILOT_DTYPE
from roomreel.llm.splitters import Splitters
from roomreel.llm.tokens import CHUNK_BYTES, ID_DTYPE, Encoder
from roomreel.session import get_shuffle_partitions
from roomreel.sources import files, scratch

KEY_DTYPE = np.dtype("<i8")
# `offset` and `length` are in tokens. The fingerprint is a bijective hash, so lookups have no false positives.
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4"), ("shard", "<u4")]
)

_MANIFEST_FILE = "manifest.json"
_LOCATION_COLUMNS = ("shard", "offset", "length")
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class StoredFile:
    """Manifest entry for a shard (`size` in tokens) or an index partition (`size` in keys). Empty ones have no file."""

    name: str = ""
    size: int = 0


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_type: str
    shards: tuple[StoredFile, ...]
    index_parts: tuple[StoredFile, ...]

    @classmethod
    def write(
        cls, docs: DataFrame, encoder: Encoder, folder: str, shards: int | None = None
    ) -> TokenStore:
        """Tokenize `docs` and write a new store, by default with one shard per shuffle partition.

        Token ids use 16 bits if the vocabulary fits. A null or empty text is stored as just the end token, and long
        texts are not truncated. The store is keyed by `doc_id`: rows with a null id are dropped, and duplicate ids
        keep only the text that sorts first. Empty input gives an empty store. Other columns are ignored.
        """
        spark = docs.sparkSession
        folder = files.qualify_path(spark, folder)
        num_shards = shards or get_shuffle_partitions(spark)
        if files.exists(spark, files.join(folder, _MANIFEST_FILE)):
            raise FileExistsError(f"{folder} already holds a token store")
        id_type = "<u2" if encoder.highest_id < 1 << 16 else "<u4"

        valid_df = select_texts(docs).filter(col("doc_id").isNotNull())
        shard_id = Splitters.sample(valid_df, "doc_id", num_shards).range_of("doc_id")
        sorted_df = valid_df.repartitionById(num_shards, shard_id).sortWithinPartitions(
            "doc_id", "text"
        )
        write_shard = partial(
            _write_shard, folder, spark.sparkContext.broadcast(encoder), id_type
        )
        schema = "doc_id long, shard int, offset long, length long, name string"
        locations = scratch.save(tasks.map_partitions(sorted_df, write_shard, schema))
        shard_files = _build_file_list(
            locations.rows.groupBy("shard", "name").sum("length"), num_shards
        )
        index_df = locations.rows.select(
            "doc_id", *_LOCATION_COLUMNS, _index_part(num_shards).alias("part")
        )
        write_part = partial(_write_index_part, folder)
        index_files_df = tasks.map_groups(
            index_df, ["part"], write_part, "part int, name string, keys long"
        )
        store = cls(
            folder, id_type, shard_files, _build_file_list(index_files_df, num_shards)
        )
        locations.discard()

        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        files.write_text(
            spark, files.join(folder, _MANIFEST_FILE), json.dumps(manifest)
        )
        return store

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a completed store. This and `get` need no Spark session, so a training data loader can call them."""
        with _open_input(folder, _MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        file_lists = (
            tuple(StoredFile(**file) for file in manifest[name])
            for name in ("shards", "index_parts")
        )
        return cls(str(folder), manifest["id_type"], *file_lists)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored.

        A lookup takes three reads regardless of the store's size: the pilot, the index entry and the token ids.
        """
        part = self.index_parts[
            zlib.crc32(str(doc_id).encode()) % len(self.index_parts)
        ]
        if not part.size:
            return None
        fingerprint = _fingerprints(np.array([doc_id], KEY_DTYPE))
        with _open_input(self.folder, f"{part.name}.index") as file:
            pilot = _read(
                file,
                PILOT_DTYPE,
                perfect_hash.compute_buckets(fingerprint, part.size)[0],
                1,
            )
            slot = perfect_hash.compute_slots(fingerprint, pilot, part.size)[0]
            entry = _read(file, ENTRY_DTYPE, slot, 1, skipped_bytes=_pilot_bytes(part))[
                0
            ]
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(
            self.folder, f"{self.shards[entry['shard']].name}.ids"
        ) as file:
            return _read(file, np.dtype(self.id_type), entry["offset"], entry["length"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""

        def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                if self.shards[shard_id].size:
                    with _open_input(
                        self.folder, f"{self.shards[shard_id].name}.keys"
                    ) as file:
                        yield {"doc_id": np.frombuffer(file.read(), KEY_DTYPE)}

        return tasks.map_partitions(
            spark.range(0, len(self.shards), 1, len(self.shards)),
            read_keys,
            "doc_id long",
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Return the token `ids` and global token offset `start` of each distinct `doc_id` in `keys` that is stored."""
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        lookup_keys = distinct_keys.withColumn(
            "part", _index_part(len(self.index_parts))
        )
        locations = tasks.map_groups(
            lookup_keys,
            ["part"],
            self._locate,
            "doc_id long, shard int, offset long, length long",
        )
        locations_by_shard = locations.repartitionById(
            len(self.shards), "shard"
        ).sortWithinPartitions("offset")
        return tasks.map_partitions(
            locations_by_shard, self._read_shard, "doc_id long, start long, ids binary"
        )

    def _locate(self, keys: pa.RecordBatch) -> tasks.Columns:
        part = self.index_parts[keys["part"][0].as_py()]
        doc_ids = keys["doc_id"].to_numpy()
        if not part.size:
            return dict.fromkeys(["doc_id", *_LOCATION_COLUMNS], [])
        with _open_input(self.folder, f"{part.name}.index") as file:
            pilots = _read(file, PILOT_DTYPE, 0, perfect_hash.bucket_count(part.size))
            entries = _read(
                file, ENTRY_DTYPE, 0, part.size, skipped_bytes=_pilot_bytes(part)
            )
        fingerprints = _fingerprints(doc_ids)
        candidates = entries[_compute_slots(fingerprints, pilots, part.size)]
        is_match = candidates["fingerprint"] == fingerprints
        return {"doc_id": doc_ids[is_match]} | {
            name: candidates[name][is_match] for name in _LOCATION_COLUMNS
        }

    def _read_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        shard_offsets = arrays.lengths_to_offsets([shard.size for shard in self.shards])
        for batch in batches:
            shard_id = batch["shard"][0].as_py()
            offsets = batch["offset"].to_numpy()
            ends = offsets + batch["length"].to_numpy()
            with _open_input(self.folder, f"{self.shards[shard_id].name}.ids") as file:
                # Coalesce reads for documents with nearby start offsets.
                for read_slice in arrays.run_slices(offsets // _IDS_PER_READ):
                    base = offsets[read_slice][0]
                    ids = _read(
                        file, np.dtype(self.id_type), base, ends[read_slice][-1] - base
                    ).astype(ID_DTYPE)
                    bounds = zip(offsets[read_slice] - base, ends[read_slice] - base)
                    yield {
                        "doc_id": batch["doc_id"][read_slice],
                        "start": shard_offsets[shard_id] + offsets[read_slice],
                        "ids": [ids[start:end].tobytes() for start, end in bounds],
                    }


def _write_shard(
    folder: str,
    encoder: Broadcast[Encoder],
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    chunks = tasks.iter_text_chunks(_deduplicate_by_doc_id(batches), CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    name = _attempt_name(shard_id)
    with _open_output(folder, f"{name}.ids") as ids_file, _open_output(
        folder, f"{name}.keys"
    ) as keys_file:
        for chunk in chain([first_chunk], chunks):
            encoded = encoder.value.encode(chunk["text"])
            ids_file.write(np.frombuffer(b"".join(encoded), ID_DTYPE).astype(id_type))
            keys_file.write(chunk["doc_id"].to_numpy().astype(KEY_DTYPE))
            offsets = tokens_written + arrays.lengths_to_offsets(
                [len(ids) // ID_DTYPE.itemsize for ids in encoded]
            )
            tokens_written = offsets[-1]
            yield {
                "doc_id": chunk["doc_id"],
                "shard": [shard_id] * len(chunk),
                "offset": offsets[:-1],
                "length": np.diff(offsets),
                "name": [name] * len(chunk),
            }


def _deduplicate_by_doc_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_doc_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        first_indices = arrays.run_starts(doc_ids)
        yield batch.take(first_indices[doc_ids[first_indices] != previous_doc_id])
        previous_doc_id = doc_ids[-1]


def _write_index_part(folder: str, locations: pa.RecordBatch) -> tasks.Columns:
    fingerprints = _fingerprints(locations["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = _compute_slots(fingerprints, pilots, len(locations))
    entries = np.zeros(len(locations), ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for field in _LOCATION_COLUMNS:
        entries[field][slots] = locations[field].to_numpy()
    part = locations["part"][0].as_py()
    name = _attempt_name(part)
    with _open_output(folder, f"{name}.index") as file:
        file.write(pilots.tobytes() + entries.tobytes())
    return {"part": [part], "name": [name], "keys": [len(entries)]}


def _index_part(num_parts: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_parts).cast("int")


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return arrays.mix64(doc_ids.view(np.uint64))


def _compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, key_count: int
) -> np.ndarray:
    return perfect_hash.compute_slots(
        fingerprints,
        pilots[perfect_hash.compute_buckets(fingerprints, key_count)],
        key_count,
    )


def _pilot_bytes(part: StoredFile) -> int:
    return perfect_hash.bucket_count(part.size) * PILOT_DTYPE.itemsize


def _build_file_list(files_df: DataFrame, count: int) -> tuple[StoredFile, ...]:
    """Collect (number, name, size) rows into `count` manifest entries, filling gaps with empty entries."""
    files_by_number = {
        number: StoredFile(name, size) for number, name, size in files_df.collect()
    }
    return tuple(files_by_number.get(number, StoredFile()) for number in range(count))


def _attempt_name(number: int) -> str:
    return f"{number:06d}-{uuid.uuid4().hex[:12]}"


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    folder = str(folder)
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_input(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    return file_system.open_input_file(files.join(path, name))


def _open_output(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(files.join(path, name))


def _read(
    file: pa.NativeFile, kind: np.dtype, first: int, count: int, skipped_bytes: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * kind.itemsize, skipped_bytes + int(first) * kind.itemsize
        ),
        kind,
    )
