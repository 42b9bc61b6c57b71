"""Path expressions for the corpus layout ``<root>/<label>/<file>``.

Names are used byte for byte: no escaping or Unicode normalisation, so NFC and
NFD spellings stay different files and two classes never share an output path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage scheme of the corpus URIs and the local mount the decoder opens.
STORAGE_SCHEME = "dbfs:"
LOCAL_MOUNT = "/dbfs"
# Folder under the corpus root that holds prepared output; never a class.
PREPARED_FOLDER = "Preprocessed"


def mount_root(root: str, scheme: str = STORAGE_SCHEME, mount: str = LOCAL_MOUNT) -> str:
    """Replace every occurrence of the storage scheme by its local mount."""
    return root.replace(scheme, mount)


def direct_child_path(root: str, label: Column | str = "label", file_name: Column | str = "file_name") -> Column:
    """``root/label/file_name``: the path a direct child of a class folder has."""
    return F.concat(F.lit(root.rstrip("/") + "/"), F.col(label) if isinstance(label, str) else label,
                    F.lit("/"), F.col(file_name) if isinstance(file_name, str) else file_name)


def source_path(root: str) -> Column:
    """Local path the decoder opens: the mounted root joined with class and name."""
    return direct_child_path(mount_root(root))


def output_path(mount: str, split: Column | str = "split") -> Column:
    """``<mount>/Preprocessed/<split>/<label>/<file_name>``."""
    return F.concat(F.lit(mount.rstrip("/") + f"/{PREPARED_FOLDER}/"),
                    F.col(split) if isinstance(split, str) else split,
                    F.lit("/"), F.col("label"), F.lit("/"), F.col("file_name"))
