"""Private set intersection and private key-value lookup on Spark."""

import sys

from pyspark import cloudpickle

from veiljoin.operators.build import (
    build_index,
    clear,
    publish_index,
    replace_contents,
    rotate_secret,
)
from veiljoin.operators.exchange import Receiver, answer_request
from veiljoin.operators.export import (
    apply_delta,
    export_index,
    relocate_index,
    write_delta,
)
from veiljoin.operators.lookup import (
    answer_probes,
    contains,
    get_labels,
    look_up,
    matches,
    misses,
)
from veiljoin.operators.maintenance import (
    apply_changes,
    compact,
    remove,
    reshard,
    upsert,
)
from veiljoin.operators.records import project_records
from veiljoin.secret import Secret
from veiljoin.session import build_session
from veiljoin.settings import IndexSettings
from veiljoin.storage.index import Index

__all__ = [
    "Index",
    "IndexSettings",
    "Receiver",
    "Secret",
    "answer_probes",
    "answer_request",
    "apply_changes",
    "apply_delta",
    "build_index",
    "build_session",
    "clear",
    "compact",
    "contains",
    "export_index",
    "get_labels",
    "look_up",
    "matches",
    "misses",
    "project_records",
    "publish_index",
    "relocate_index",
    "remove",
    "replace_contents",
    "reshard",
    "rotate_secret",
    "upsert",
    "write_delta",
]

# Pickle helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
