"""Hash expressions used as change detectors and surrogate keys.

Two recipes exist:

* ``content_key`` is the plain recipe: MD5 of the columns' text glued together
  with no separator, NULL as ``''`` and booleans as ``1``/``0``. Adjacent values
  can merge (``('ANNA','LEE')`` equals ``('ANN','ALEE')``) and NULL equals
  ``''``; it is kept for users who need those exact key values.
* ``row_hash`` encodes every value unambiguously (byte length, a colon, the
  text; ``-`` for NULL) before hashing, so two rows hash alike exactly when all
  values are equal.

``version_key`` is the surrogate key of one dimension version: a ``row_hash``
of the natural key and the version's ``valid_from`` date, so every version gets
its own key and reruns reproduce the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _token(c: ColumnLike) -> Column:
    """Self-delimiting text of one value: ``<bytes>:<text>``, or ``-`` for NULL."""
    text = _col(c).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: Sequence[ColumnLike]) -> Column:
    """MD5 (32 lower-case hex digits) of the unambiguous encoding of ``columns``."""
    if not columns:
        raise ValueError("row_hash needs at least one column")
    return F.md5(F.concat(*[_token(c) for c in columns]))


def version_key(natural_key: Sequence[ColumnLike], valid_from: ColumnLike) -> Column:
    """Surrogate key of the version of ``natural_key`` that opens on ``valid_from``."""
    return row_hash([*natural_key, _col(valid_from).cast("date")])


def content_key(columns: Sequence[ColumnLike], types: dict[str, DataType] | None = None) -> Column:
    """Content key: MD5 of the values' text with no separator.

    NULL becomes ``''``; a boolean column becomes ``'1'`` for true and ``'0'``
    for false or NULL. ``types`` names the boolean columns when ``columns`` are
    given by name; Column arguments must already be text or numbers.
    """
    types = types or {}
    parts = []
    for c in columns:
        if isinstance(c, str) and isinstance(types.get(c), BooleanType):
            parts.append(F.when(F.col(c), F.lit("1")).otherwise(F.lit("0")))
        else:
            parts.append(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.md5(F.concat(*parts))
