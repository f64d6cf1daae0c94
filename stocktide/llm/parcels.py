"""Shuffles arrays of small records between the rows of two tables, as one message per sender-receiver pair.

A token or a count takes a few bytes in a message, but several times as many as a separate row.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    run_start_mask,
    from_planes,
    lengths_to_offsets,
    byte_shuffle,
)

MESSAGES_TYPE = "array<struct<address:long,compressed:boolean,records:binary>>"

_MIN_COMPRESSED_RECORDS = 64


class Parcels(NamedTuple):
    """Records grouped into messages by address, which is the ``id`` of the destination or source row."""

    addresses: np.ndarray
    offsets: np.ndarray
    records: np.ndarray

    @classmethod
    def to(cls, addresses: np.ndarray, records: np.ndarray) -> "Parcels":
        """Group records into messages. Expects one address per record, with the records sorted by address."""
        run_starts = np.flatnonzero(run_start_mask(addresses))
        return cls(addresses[run_starts], np.append(run_starts, len(records)), records)

    @classmethod
    def read(cls, value: pa.ListScalar, dtype: DTypeLike) -> "Parcels":
        """Deserialize a ``MESSAGES_TYPE`` value. Null is treated as empty."""
        dtype, messages = np.dtype(dtype), value.as_py() or []
        payloads = [
            (from_planes if msg["compressed"] else np.frombuffer)(msg["records"], dtype)
            for msg in messages
        ]
        addresses = np.array([msg["address"] for msg in messages], np.int64)
        return cls(
            addresses,
            lengths_to_offsets(list(map(len, payloads))),
            np.frombuffer(b"".join(payloads), dtype),
        )

    def answered(self, responses: np.ndarray) -> "Parcels":
        """Return messages with one response per record, addressed to that record's sender."""
        return self._replace(records=responses)

    def column(self) -> list:
        """Serialize to a single-row ``MESSAGES_TYPE`` column."""
        payloads = (
            self.records[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        messages = [
            (
                (address, True, byte_shuffle(payload))
                if len(payload) >= _MIN_COMPRESSED_RECORDS
                else (address, False, payload.tobytes())
            )
            for address, payload in zip(self.addresses.tolist(), payloads)
        ]
        return [messages]


def route_messages(senders: DataFrame, column: str) -> DataFrame:
    """Group the messages in ``column`` by receiver ``id``, replacing each address with the sender's id.

    Messages are sorted by sender, so responses come back in the order in which the records were sent.
    """
    messages = senders.select(F.col("id").alias("sender"), F.inline(column))
    inbox = F.sort_array(
        F.collect_list(
            F.struct(F.col("sender").alias("address"), "compressed", "records")
        )
    )
    return messages.groupBy(F.col("address").alias("id")).agg(inbox.alias(column))
