"""Generate labelled training examples for the PII model from an unannotated corpus.

Synthetic entities are inserted into sentences from the corpus, along with similar-looking negatives such as dates,
versions and prices. All values are random, so the model learns formats rather than any real person's data.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from shelftide.llm.chunks import Columns, map_chunks
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.pii import is_card
from shelftide.llm.scratch import materialize
from shelftide.llm.span_crf import MAX_EXAMPLES, Entity

# Template syntax: # is a digit, % a non-zero digit, {n} a number up to 255, {w} a word, {W} a capitalised word and {p}
# a password with punctuation. {h8}, {u8}, {c8} and {m8} are eight hex digits, uppercase alphanumerics, uppercase
# letters or mixed-case alphanumerics, and {a|b} is a or b. Guillemets delimit the entity; without them, the whole
# template is the entity.
_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_DATES = [
    "19##-0%-1#",
    "1#/0%/19##",
    "0%/2#/19##",
    "1#.0%.19##",
    f"1# {_MONTH} 19##",
    f"% {_MONTH} 19##",
]
_DATES += [f"{_MONTH} %, 19##", f"{_MONTH} 2#, 19##"]
_STREET = "{Street|Road|Avenue|Lane|Drive|Boulevard|St|Rd|Ave}"
_DOMAIN = "{com|org|net|edu}"
_PASSWORD = "{password|password|passwd|pwd|passphrase|PASSWORD}"
_KEY = "{secret|token|api_key|apikey|API_KEY|access_token|client_secret}"
ENTITY_TEMPLATES = {
    "email": [
        *(
            "{w}@{w}.com",
            "{w}.{w}@{w}.org",
            "{w}.##@{w}#.{w}.com",
            "{w}_{w}#@{w}.co.uk",
            "{w}##@{w}-{w}.net",
        ),
        *(
            prefix + _DOMAIN
            for prefix in (
                "{w} at {w} dot ",
                "{w} dot {w} at {w} dot ",
                "{w} [at] {w} [dot] ",
            )
        ),
        *(
            prefix + _DOMAIN
            for prefix in ("{w} at {w} dot ", "{w}(at){w}(dot)", "{w} @ {w}.")
        ),
    ],
    "ip": [
        *("{n}.{n}.{n}.{n}", "«{n}.{n}.{n}.{n}»:%###"),
        *("2001:{h3}:{h4}:{h4}:{h4}:{h4}:{h3}:{h4}", "fe80::{h4}:{h4}:{h4}:{h4}"),
        *("2001:{h3}::%", "2###:{h4}:{h4}::{h4}", "{fd|fe}{h2}::{h2}"),
    ],
    "card": [
        *("%###############", "%### #### #### ####", "3### ###### #####"),
        *("%###-####-####-####", "%###.####.####.####"),
    ],
    "phone": [
        *(
            "+1 (%##) ###-####",
            "+%# ## #### ####",
            "+%# % ## ## ## ##",
            "+%##########",
            "+1-%##-###-####",
        ),
        *(
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "1-%##-###-####",
            "0%# #### ####",
            "0% ## ## ## ##",
        ),
    ],
    "national_id": ["%##-##-####"],
    "secret": [
        *(
            "AKIA{u16}",
            "ghp_{m36}",
            "password=«{h16}»",
            "password: «{m10}»",
            'passwd = "«{m12}»"',
            "secret=«{h32}»",
        ),
        *('token = "«{h40}»"', "token=«{m24}»", "api_key: «{h32}»", "Bearer «{m40}»"),
        *(
            _PASSWORD + suffix
            for suffix in (
                "{=|: }«{p}»",
                '{=|: | = }"«{p}»"',
                "{=|: }«{m10}»",
                "{=|: | is }«{w}%#»",
            )
        ),
        *(
            "{c2}_PASSWORD=«{p}»",
            "password is «{p}»",
            _KEY + "{=|: }«{m32}»",
            "sk_live_{m24}",
        ),
    ],
    "iban": [
        *(
            "DE## #### #### #### #### ##",
            "GB## {c4} #### #### #### ##",
            "NL## {c4} #### #### ##",
        ),
        *(
            "FR## #### #### #### #### #### ###",
            "ES## #### #### #### #### ####",
            "{c2}####################",
        ),
    ],
    "address": [
        f"{number} {name} {_STREET}"
        for number in ("%", "%#", "%##", "%###")
        for name in ("{W}", "{W} {W}")
    ],
    "name": [
        *(
            "{Mr|Mrs|Ms|Dr|Prof}{.|} «{W} {W}»",
            "{Name|name|Patient|Customer|Signed}: «{W} {W}»",
            "Dear «{W} {W}»",
        ),
        *(
            "{My|my|her|his|their} name is «{W} {W}»",
            "«{W} {W}»{, born| was born| (born|, DOB}",
        ),
    ],
    "birth_date": [
        "{born|born on|DOB|DOB:|date of birth:|date of birth is|birthday:} "
        + f"«{day}»"
        for day in _DATES
    ],
}
ENTITY_PREFIXES = {
    "email": ["email: ", "contact ", "write to ", "mailto:"],
    "ip": ["IP ", "host: ", "from "],
    "card": ["card ", "card number: ", "Visa "],
    "phone": ["call ", "phone: ", "Tel. ", "fax "],
    "national_id": ["SSN ", "SSN: ", "social security number "],
    "iban": ["IBAN ", "IBAN: ", "account "],
    "address": ["lives at ", "address: ", "ship to "],
}
NEGATIVE_TEMPLATES = [
    *(
        "%",
        "%#",
        "%##",
        "%###",
        "%####",
        "%#####",
        "%#######",
        "19##",
        "(20##)",
        "19##-20##",
        "[%#]",
        "%#th",
        "#.##",
    ),
    *(
        "20##-0%-1#",
        "1#/0%/20##",
        "1#.0%.20##",
        "1#:3#",
        "1#:2#:4#",
        "20##-1#-2# 1#:0#:3#",
        "May %, 20##",
    ),
    *(
        "Version %.#.",
        "version %.",
        "v%.#.##",
        "%.#",
        "%.#.#",
        "%.#.#.#.#",
        "%#.#.%####.###",
        "{w}-{w} %.0.",
    ),
    *(
        "%.#####",
        "$%,###.##",
        "%,###,###",
        "% ### ###",
        "%## kg",
        "%#-%#",
        "pp. %##-%##",
        "%# %# %# %# %#",
    ),
    *(
        "%## %## %##",
        "%###x%##",
        "ISBN 978-#-###-#####-#",
        "978##########",
        "order %#########",
        "id=%####",
    ),
    *(
        "page={n}",
        "17########",
        "19## 19## 20##",
        "commit {h40}",
        "sha256: {h64}",
        "md5 {h32}",
        "{h7}",
    ),
    *(
        "{h8}-{h4}-{h4}-{h4}-{h12}",
        "0x{h8}",
        "{u4}",
        "{w}#",
        "{w}_#",
        "https://{w}.com/{w}/%###",
        "{w}.com",
    ),
    *(
        "@{w}",
        "{w} at {w}",
        "the dot {w}",
        "at % {w}",
        "a dot",
        "{w} = %##",
        "token {w} %",
    ),
]
# Non-PII text that has an entity's context cue without its format, or its format without the cue or a valid checksum.
HARD_NEGATIVE_TEMPLATES = [
    *(
        _PASSWORD + suffix
        for suffix in (": {w} {w}", ": {w}", " is {w}", " {w}", ": {W} {w}")
    ),
    *(
        "{w} at {w} dot {w}",
        "{w} at {w} dot {w}",
        "{w} dot {w} at {w}",
        _KEY + "{:| is|} {w}",
        "{w}::{w}",
        "{w}-{m4}!",
    ),
    *(
        "{order|tracking|serial|invoice} number %###############",
        "%###############",
        "%### #### #### ####",
    ),
    *(
        "{W} {W}",
        "{in|the|of|is|to} {W} {W}",
        "{W} {W} {W}",
        "{w}: {W} {W}",
        "{w}. {W} {W}",
        "{W} {W}{,| was} {w}",
    ),
    *(
        "{W} {W}.",
        "{W} {W} {W} {W}",
        "{W}. {W} {W}",
        "{w}.\n{W} {W}",
        "{w}, {W} {W}",
        "({W} {W})",
        "{W} {W}:",
    ),
    *(
        "%# {W} {W}",
        "%### {W} {W}",
        "% {W} {w}",
        "{W} " + _STREET,
        "name{:| is} {w} {w}",
        "born in 19##",
        "{c4}-%###",
    ),
    *("{on |on |date: |due |is |}" + day for day in _DATES),
]

_ALPHABETS = {
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "c": string.ascii_uppercase,
    "m": string.ascii_letters + string.digits,
}
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")
# Letters with optional surrounding punctuation, or punctuation alone: the model must also see non-PII tables and markup.
_NON_PII_TOKEN = re.compile(r"[^\w@=]*+[^\W\d_]*+[^\w@=]*+")


def generate_synthetic_examples(
    docs: DataFrame,
    num_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    max_chars: int = 160,
) -> DataFrame:
    """Generate about `num_examples` rows of `text` and `spans` from a sample of up to `num_examples` documents.

    Each row is built from a full sentence or line, with tokens that could be real PII removed. Only sentences of at
    most `max_chars` characters are used, which bounds the sample size. Empty input gives empty output.
    """
    texts = select_text_bytes(docs)
    sampled_ids = materialize(
        texts.select("doc_id")
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(num_examples)
    )
    examples_per_doc = -(-num_examples // max(sampled_ids.count(), 1))

    def generate_for_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        examples = []
        for row in chunk.to_pylist():
            sentences = _SENTENCE_END.split(row["text"].decode(errors="replace"))
            short_sentences = [
                sentence.split()
                for sentence in sentences
                if 0 < len(sentence.strip()) <= max_chars
            ] or [[]]
            rng = random.Random(f"{seed} {row['doc_id']}")
            examples += [
                example(filter(_NON_PII_TOKEN.fullmatch, words), rng)
                for words in rng.choices(short_sentences, k=examples_per_doc)
            ]
        yield dict(zip(("text", "spans"), zip(*examples)))

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return map_chunks(
        texts.join(broadcast(sampled_ids), "doc_id"), generate_for_chunk, schema
    )


def example(words: Iterable[str], rng: random.Random) -> tuple[str, list[Entity]]:
    """Insert one or two entities or negatives, sometimes adjacent, into `words`. Return the text and entity spans."""
    parts = [(None, word) for word in words]
    position = rng.randint(0, len(parts))
    for _ in range(rng.randint(1, 2)):
        position = position if rng.random() < 0.4 else rng.randint(0, len(parts))
        parts.insert(position, _generate_snippet(rng))

    text, spans = "", []
    for kind, part in parts:
        if kind:
            spans.append(
                (kind, len(text) + part.index("«"), len(text) + part.index("»") - 1)
            )
        text += re.sub("[«»]", "", part) + ("\n" if rng.random() < 0.05 else " ")
    return text, spans


def _generate_snippet(rng: random.Random) -> tuple[str | None, str]:
    suffix = rng.choice(["", "", "", "", ".", ",", ";"])
    if rng.random() < 0.45:
        template = rng.choice(rng.choice([NEGATIVE_TEMPLATES, HARD_NEGATIVE_TEMPLATES]))
        return (
            None,
            next(
                text
                for text in _generate_template_values(template, rng)
                if not _contains_card_number(text)
            )
            + suffix,
        )
    (kind,) = rng.choices(
        list(ENTITY_TEMPLATES),
        [len(templates) + 2 for templates in ENTITY_TEMPLATES.values()],
    )
    template = rng.choice(ENTITY_TEMPLATES[kind])
    template = (
        template
        if "«" in template
        else rng.choice(["«{}»"] * 12 + ["<«{}»>", "(«{}»)", '"«{}»"']).replace(
            "{}", template
        )
    )
    text = next(
        text
        for text in _generate_template_values(template, rng)
        if kind != "card" or _contains_card_number(text)
    )
    return (
        kind,
        (rng.choice(ENTITY_PREFIXES.get(kind, [""])) if rng.random() < 0.3 else "")
        + text
        + suffix,
    )


def _contains_card_number(text: str) -> bool:
    return is_card(re.sub("[^0-9]", "", text).encode())


def _generate_template_values(template: str, rng: random.Random) -> Iterator[str]:
    while True:
        yield _fill_template(template, rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0].strip("{}"):
            case "#":
                return str(rng.randrange(10))
            case "%":
                return str(rng.randrange(1, 10))
            case "n":
                return str(rng.randrange(256))
            case "w":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            case "W":
                return _fill_template("{w}", rng).capitalize()
            case "p":
                pieces = rng.choices(
                    ["{m4}", "{m6}", "{w}#", "{W}##", "{W}", "{h5}"],
                    k=rng.randint(2, 3),
                )
                joined = rng.choice("--_!#$%*+&").join(
                    _fill_template(piece, rng) for piece in pieces
                )
                return joined + _fill_template("{!|!|$|||}", rng)
            case choices if "|" in choices:
                return rng.choice(choices.split("|"))
            case code:
                return "".join(rng.choices(_ALPHABETS[code[0]], k=int(code[1:])))

    return re.sub(r"[#%]|\{[^{}]+\}", fill_placeholder, template)
