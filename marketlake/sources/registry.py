"""The schema registry: writer schemas by id, as a small dimension table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
