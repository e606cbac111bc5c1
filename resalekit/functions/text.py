"""Text cleaning: strip Unicode whitespace at both ends, normalise keys.

Spark's one-argument ``trim`` strips only the ASCII space, so tabs and no-break
spaces would survive and split groups. ``btrim`` with an explicit character set
runs in the JVM like ``trim`` does and keeps whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_text(col: Column | str) -> Column:
    """Remove all Unicode whitespace at both ends; inner spaces and case stay.

    Text that starts and ends with a visible ASCII character, as nearly all does, has nothing
    to remove. Comparing those two characters takes far less time than ``btrim``.
    """
    c = F.col(col) if isinstance(col, str) else col
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(UNICODE_WHITESPACE)))


def normalize_key(col: Column | str) -> Column:
    """Trim Unicode whitespace at both ends, then upper-case; inner spaces stay."""
    return F.upper(trim_text(col))
