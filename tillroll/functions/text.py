"""Text clean-up that handles all of Unicode, where ``trim`` and ``initcap`` know only the space."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has no white space beyond the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The ASCII ranges are redundant, but settle most characters without a Unicode lookup.
_UNCASED_RUN = r"[^A-Za-z \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++"
_WORD_BREAK = "~ "


def strip(text: Column | str) -> Column:
    """Remove outer white space, tabs and no-break spaces included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Start a word after every character that has no case: ``X-LARGE 6PK`` gives ``X-Large 6Pk``.

    ``initcap`` starts words only after spaces, so a break is put behind each run of uncased
    characters and taken out again. Text that itself contains the break gets one more, and survives.
    """
    spaced = F.regexp_replace(text, _UNCASED_RUN, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(spaced), F.lit(_WORD_BREAK), F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Upper-case a to z and leave every other character alone."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
