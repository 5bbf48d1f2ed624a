"""Generate synthetic training examples for a corpus without PII annotations.

Synthetic PII values and hard negatives (similar-looking non-PII values) are inserted into lines of
the corpus. No real personal data is used: each value is randomly generated from a template.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from tillworks.llm.pii_candidates import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, Sequence[Span]]

# In a template, <d3> expands to 3 characters from alphabet d, and <a3-8> to 3-8 from alphabet a.
_ALPHABETS = {
    "d": string.digits,
    "n": string.digits[2:],
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Each family is (PII kind or None for negatives, context prefixes, value templates).
_TEMPLATE_FAMILIES = [
    ("email", "|mail |contact: ", "<a3-9> [at] <a4-9> [dot] com|<a3-9>(at)<a4-9>.org"),
    (
        "email",
        "|write to ",
        "<a3-9> at <a4-9> dot <a2-3>|<a3-6>.<a3-8> @ <a4-9>.<a2-3>",
    ),
    (
        "email",
        "|email: ",
        "<a3-8>.<d2>@<a4-8><d1>.<a4-8>.com|<a2-4>é<a2-4>@<a4-9>.<a2-3>",
    ),
    (
        "ip",
        "|from |host ",
        "2001:db8:<x4>:<x4>:<x3-4>:<x4>:<x2-4>:<x4>|2001:db8:<x2-4>::<x1-4>",
    ),
    (
        "card",
        "||card |visa: ",
        "4<d15>|5<d15>|37<d13>|4<d3> <d4> <d4> <d4>|5<d3>.<d4>.<d4>.<d4>",
    ),
    (
        "phone",
        "||call |tel. ",
        "+1 (<n3>) <n3>-<d4>|(<n3>) <n3>-<d4>|+1 <n3> <n3> <d4>",
    ),
    (
        "phone",
        "|phone: |fax ",
        "<n3>-<n3>-<d4>|<n3>.<n3>.<d4>|1-<n3>-<n3>-<d4>|+<n2> <d3> <d7>",
    ),
    (
        "phone",
        "|mobile |tel: ",
        "0<n2> <d4> <d4>|0<n1> <d2> <d2> <d2> <d2>|0<n2-3> <d6-8>",
    ),
    ("phone", "phone |call me on |cell: ", "<n3><d7>|<n3> <d3> <d4>|<n3>-<d4>|0<d10>"),
    (
        "iban",
        "|IBAN |account ",
        "DE00<d18>|GB00 <A4> <d4> <d4> <d4> <d2>|FR00<d23>|NL00<A4><d10>",
    ),
    ("national_id", "||SSN |ssn: ", "<d3>-<d2>-<d4>"),
    ("national_id", "SSN |social security no. |tax id: ", "<d9>|<d3> <d2> <d4>"),
    (
        "secret",
        "",
        "AKIA<K7><d1><K8>|AKIA<A9><d1><A6>|ghp_<k18><d1><k17>|sk-<k9><d1><k20-38>",
    ),
    (
        "secret",
        'password=|token = "|api_key: |secret="|Bearer ',
        "<x9><d1><x8-54>|<k9><d1><k8-30>",
    ),
    (
        "secret",
        "password: |pwd=|passwd = |password=",
        "<k8-14>|<A1><a4-7><d2-4>!|<a5-9><d1-3>",
    ),
    (
        None,
        "|on |date: ",
        "20<d2>-0<n1>-1<d1>|1<d1>.0<n1>.19<d2>|<n1>/2<d1>/20<d2>|19<d2>-20<d2>",
    ),
    (
        None,
        "|at |time: |mac ",
        "1<d1>:<d2>:<d2>|<d1>:<d2>:<d2>|<x2>:<x2>:<x2>:<x2>:<x2>:<x2>",
    ),
    (
        None,
        "|total |price: |$",
        "<n1-4>.<d2-8>|<n1-3> <d3> <d3>|<n1-3>.<d3>.<d3>|<n1><d5-10>",
    ),
    (None, "|version |v", "<d1>.<d1-2>.<d1-5>|<d2>.<d1>.<n4>.<d2-3>"),
    (
        None,
        "|scores ",
        "<n1-3> <d1-3> <d1-3> <d1-3> <d1-3> <d2> <d2>|19<d2> 19<d2> 20<d2> 20<d2>",
    ),
    (
        None,
        "order |invoice no. |serial: |tracking |ref ",
        "<d8-18>|<d3>-<d7>-<d7>|<d3>-<d3>-<d4>",
    ),
    (None, "|ISBN |part ", "978-<d1>-<d3>-<d5>-<d1>|<A2><d10-14>|<d2-4>-<d2-3>"),
    (None, "commit |sha256: |md5=|checksum ", "<x32>|<x40>|<x64>"),
    (
        None,
        "|uuid: |file ",
        "<x8>-<x4>-<x4>-<x4>-<x12>|<a4-8>_<a4-8>_20<d2>_<a3-6>|<a14-24><d1-2>",
    ),
    (
        None,
        "|see |url=",
        "https://<a4-9>.com/<a4-8>/<d2-5>/<a4-9>|/<a3-6>/<a4-8><d1>/<a5-9>",
    ),
    (
        None,
        "note: |name=|mode: |Subject: |x = ",
        "<a6-24>|<A1><a5-12>|<a3-6>_<a3-8>|<a5-9><d1-3>",
    ),
    (None, "the key: |pass: |token = |password: ", "<a6-10>|<a3-6>.<a3-8>()"),
    (
        None,
        "",
        "<a4-8>@<d1>.<d1-2>.<d1>|<a3-8> @ <a4-8>|<d1-3> @ <d2>.<d2>|<a3-8>@<a4-6>",
    ),
]


def generate_synthetic_examples(
    lines: Sequence[str], num_examples: int
) -> Iterator[Example]:
    """Yield ``num_examples`` lines with one or two adjacent values inserted, and their PII spans."""
    rng = random.Random(0)
    for _ in range(num_examples):
        words = rng.choice(lines or [""]).split(" ")
        insert_at = rng.randint(0, len(words))
        text = " ".join([*words[:insert_at], ""])
        spans = []
        for kind, prefixes, templates in rng.choices(
            _TEMPLATE_FAMILIES, k=rng.choice([1, 1, 2])
        ):
            text += rng.choice(prefixes.split("|"))
            value = _generate_value(kind, rng.choice(templates.split("|")), rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + " "
        yield text + " ".join(words[insert_at:]), spans


def _generate_value(kind: str | None, template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    value = _PLACEHOLDER.sub(expand_placeholder, template)
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
