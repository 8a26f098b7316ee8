"""Replace personal identifiers, dates and email addresses with format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values map consistently across
documents, tasks and runs without a lookup table. The transformation is a single column expression
that runs in the JVM and needs no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.expressions import all_matches, interleave, let
from tillflow.llm.feistel import permute
from tillflow.llm.personal_formats import FORMATS, PiiFormat
from tillflow.llm.tasks import unique_column_name

# Do not match inside a word, a longer number or a decimal. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"

# Every format contains a digit or "@", so most texts can be skipped because they have neither.
_PREFILTER_PATTERN = "[0-9@]"


def _encode_candidate(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the candidate's mixed-radix encoding in the first format that accepts it, or null."""

    def try_encode(format_index: int, fmt: PiiFormat) -> Column:
        radices = fmt.radices(value)
        tweak = F.concat_ws(
            "|", F.lit(fmt.kind), fmt.kept(value), radices.cast("array<string>")
        )
        encoded = F.struct(
            F.lit(format_index).alias("format"),
            F.lit(fmt.kind).alias("kind"),
            fmt.places(value).alias("places"),
            radices.alias("radices"),
            tweak.alias("tweak"),
        )
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), encoded)
        )

    return F.coalesce(
        *(try_encode(format_index, fmt) for format_index, fmt in enumerate(formats))
    )


def _make_replacer(
    key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Callable[[Column], Column]:
    def replace(value: Column) -> Column:
        def build_replacement(encoded: Column) -> Column:
            def render(digits: Column) -> Column:
                cases = (
                    F.when(encoded["format"] == format_index, fmt.write(value, digits))
                    for format_index, fmt in enumerate(formats)
                )
                return F.coalesce(*cases, value)

            permuted = permute(
                encoded["places"], encoded["radices"], key, encoded["tweak"], inverse
            )
            return F.struct(
                let(permuted, render).alias("text"), encoded["kind"].alias("kind")
            )

        return let(_encode_candidate(value, formats), build_replacement)

    return replace


def replace_values(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of replaced values, in order.

    With ``inverse``, pseudonyms generated with the same key are restored to their original values,
    except that leading zeros in dates may differ. Anyone who can read the query plan can do the
    same, so plans and event logs must be protected like the key.

    Each candidate uses the first of ``formats`` that accepts it. If a pseudonym is also valid in an
    earlier format, such as a day-first date that also parses as month-first, it can only be
    reversed by excluding that format.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    unique_patterns = dict.fromkeys(fmt.pattern for fmt in formats)
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(unique_patterns)}){_RIGHT_BOUNDARY}"

    def build_result(values: Column) -> Column:
        new_text = interleave(F.split(text, pattern), values["text"])
        return F.struct(
            new_text.alias("text"), F.array_compact(values["kind"]).alias("kinds")
        )

    replacements = F.transform(
        all_matches(text, pattern), _make_replacer(key, formats, inverse)
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.when(
        text.rlike(_PREFILTER_PATTERN), let(replacements, build_result)
    ).otherwise(unchanged)


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
) -> DataFrame:
    """Pseudonymize PII in ``text_column`` and list the kinds of replaced values in ``replaced``.

    Payment cards, IBANs, phone and social security numbers, IPv4 addresses, dates from 1900 to 2099
    and email addresses are replaced with valid values that use the same separators. Candidates that
    fail validation, such as a wrong check digit or 30 February, are left unchanged. Slash-separated
    dates ending in the year are parsed as month-first, falling back to day-first.

    Null and empty texts pass through unchanged with an empty array. Texts are never truncated. Rows
    are processed independently, so duplicates are preserved. An existing ``replaced`` column is
    overwritten, and an empty input yields an empty result.
    """
    temp_col = unique_column_name()
    result = replace_values(F.col(text_column).cast("string"), key, formats)
    output_cols = {
        text_column: F.col(temp_col)["text"],
        "replaced": F.col(temp_col)["kinds"],
    }
    return docs.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)
