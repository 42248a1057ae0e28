"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

Each value is matched by a regex, validated, parsed into digits, permuted under a secret key and
written back in its original format. The mapping is deterministic and one-to-one across documents,
so records stay linkable without a lookup table of the original values.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    when,
)

from duetide.llm.expressions import replace_matches, let, extract_matches
from duetide.llm.feistel import permute
from duetide.llm.personal_data import PII_TYPES, PiiType


def pseudonymize_text(
    text: Column | str,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    inverse: bool = False,
) -> Column:
    """Return a struct of pseudonymized ``text`` and ``findings``, the PII types replaced, in order.

    Separators are preserved, and so is length, except for dates with a month name or without
    leading zeros. Cards keep their first two digits and IBANs their letters, and both get valid
    check digits. Phone numbers keep their country code, email addresses their top-level domain
    and access keys their prefix. Candidates that fail validation are left unchanged.

    With the same key, ``inverse`` restores the original wherever a pseudonym parses unambiguously.
    A pseudonymized date may match an earlier format than its original did, and a card may form
    another valid card with the number before it.

    Null or empty text is returned unchanged, with no findings. Runtime is linear in text length.
    Anyone who can read the query plan can reverse the pseudonyms, so protect it like the key.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(f"(?:{pii.pattern})" for pii in pii_types)
    markers = sorted({marker for pii in pii_types for marker in pii.signs})

    def may_contain_pii(segment: Column) -> Column:
        return reduce(or_, map(segment.contains, markers))

    def parse(candidate: Column) -> Column:
        branches = [
            when(
                candidate.rlike(f"^(?:{pii.pattern})$"),
                struct(
                    lit(pii.name).alias("kind"), pii.read(candidate).alias("number")
                ),
            )
            for pii in pii_types
        ]
        return coalesce(*branches)

    def build_replacement(candidate: Column, parsed: Column) -> Column:
        type_name = parsed["kind"]
        number = parsed["number"]
        type_key = concat(lit(key_digest), type_name)
        pseudonym = let(
            permute(number["digits"], number["radices"], type_key, inverse),
            lambda digits: coalesce(
                *[
                    when(type_name == pii.name, pii.write(candidate, digits))
                    for pii in pii_types
                ]
            ),
        )
        is_valid = isnotnull(number)
        return struct(
            when(is_valid, type_name).alias("kind"),
            when(is_valid, pseudonym).otherwise(candidate).alias("text"),
        )

    def build_result(new_text: Column, findings: Column) -> Column:
        return struct(
            new_text.alias("text"), findings.cast("array<string>").alias("findings")
        )

    def pseudonymize_line(line: Column) -> Column:
        replacements = transform(
            extract_matches(line, pattern),
            lambda candidate: let(
                parse(candidate), lambda parsed: build_replacement(candidate, parsed)
            ),
        )

        def substitute(values: Column) -> Column:
            return build_result(
                replace_matches(line, pattern, values["text"]),
                array_compact(values["kind"]),
            )

        unchanged = build_result(line, array())
        return when(may_contain_pii(line), let(replacements, substitute)).otherwise(
            unchanged
        )

    def join_lines(lines: Column) -> Column:
        return build_result(array_join(lines["text"], "\n"), flatten(lines["findings"]))

    text = col(text) if isinstance(text, str) else text
    pseudonymized = let(transform(split(text, "\n"), pseudonymize_line), join_lines)
    return when(may_contain_pii(text), pseudonymized).otherwise(
        build_result(text, array())
    )


def pseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize the ``text`` column without a shuffle, leaving other columns unchanged.

    Rows are processed independently, so duplicates are kept and empty input gives empty output.
    """
    return docs.withColumn("text", pseudonymize_text("text", key, pii_types)["text"])
