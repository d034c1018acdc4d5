"""Batched shuffle for large numbers of small records, avoiding per-row overhead.

Records with the same source and destination group are packed into a packet: one row of arrays.
With very many groups each packet would hold few records, so a two-stage shuffle is used instead,
in which a relay collects the records from a block of source groups for a block of destination
groups. With n groups, each packet then holds about 1/sqrt(n) of a source group's records.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.llm.arrays import binary_array, flatten
from ebbline.llm.corpus import repartition_by_group

# Up to this many groups, a second shuffle costs more than the per-row overhead of small packets.
MAX_DIRECT_GROUPS = 1 << 15
_FIELD_TYPE = "<u4"


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records among ``groups`` numbered groups; ``block`` is each relay's fan-in/fan-out."""

    groups: int
    block: int

    @classmethod
    def between(cls, n_groups: int) -> ShuffleRouter:
        """Create a router that is direct up to ``MAX_DIRECT_GROUPS`` and two-stage above that."""
        return cls(
            n_groups,
            1 if n_groups <= MAX_DIRECT_GROUPS else math.isqrt(n_groups - 1) + 1,
        )

    def schema(self, *fields: str) -> str:
        """Return the DDL schema for packets of records with the given fields."""
        fields = (*fields, "place") if self.block > 1 else fields
        return ", ".join(
            ["group int", "origin int", *(f"{name} binary" for name in fields)]
        )

    def pack(
        self, source_id: int, dest_ids: np.ndarray, fields: dict[str, np.ndarray]
    ) -> pa.Table:
        """Pack one group's records into packets inside a task. Fields are stored as uint32."""
        if self.block > 1:
            dest_ids, fields = dest_ids // self.block, fields | {
                "place": dest_ids % self.block
            }
        return _packets(source_id // self.block, dest_ids, fields)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle each packet to its destination's partition, with the destination as ``group``."""

        def relay(incoming: pa.Table) -> pa.Table:
            fields = {
                name: unpack_field(incoming, name) for name in incoming.column_names[2:]
            }
            dest_ids = incoming["group"][0].as_py() * self.block + fields.pop("place")
            return _packets(incoming["origin"][0].as_py(), dest_ids, fields)

        if self.block > 1:
            schema = packets.drop("place").schema
            packets = packets.groupBy("group", "origin").applyInArrow(relay, schema)
        return repartition_by_group(packets.drop("origin"), "group", self.groups)


def unpack_field(packets: pa.Table, field: str) -> np.ndarray:
    """Return one field of all records in the packets as a flat array."""
    return flatten(packets[field].combine_chunks(), _FIELD_TYPE)[0]


def _packets(
    origin: int, dest_ids: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.Table:
    order = np.argsort(dest_ids, kind="stable")
    dest_ids = dest_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(dest_ids, prepend=-1))
    offsets = np.append(starts, len(order))
    header = {
        "group": dest_ids[starts],
        "origin": np.full(len(starts), origin, np.int32),
    }
    sorted_fields = {
        name: values[order].astype(_FIELD_TYPE) for name, values in fields.items()
    }
    return pa.table(
        header | {name: binary_array(sorted_fields[name], offsets) for name in fields}
    )
