"""Model registry that stores speed model versions and tracks the active one."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from kerbline.session import create_literal_df
from kerbline.sources.files import Folder

_VERSION_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
_VERSION_METADATA_FILE = "version.json"
_ACTIVE_VERSION_FILE = "_in_service.json"
