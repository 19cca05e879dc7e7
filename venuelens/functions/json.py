"""Reading texts that should hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Texts that Spark would take for JSON although they are none: {'a': 1} and {"a": NaN}.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing after it.

    Spark's JSON readers stop at the end of the first value, so the text is also
    read inside an array and inside an object: what follows the value breaks at
    least one of them.  A key may occur twice.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,map<string,string>>", STRICT)
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & inside.isNotNull()
                      & F.startswith(F.ltrim(text), F.lit("{")), F.lit(False))


def object_entries(text: Column) -> Column:
    """(key, value) of each top-level key, values as text; the last one counts if a key is repeated.

    Null unless ``text`` is exactly one JSON object.  Numbers come in Spark's
    spelling: 1.50 as 1.5, and 1e2 as 100.0.
    """
    parsed = F.from_json(text, "map<string,string>", STRICT)
    later_first = F.reverse(F.map_keys(parsed))
    entries = F.filter(F.map_entries(parsed), lambda e, i: F.array_position(later_first, e["key"])
                       == F.size(later_first) - i)
    return F.when(is_one_object(text), entries)
