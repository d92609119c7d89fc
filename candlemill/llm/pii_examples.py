"""Synthetic labelled training data for corpora without PII annotations.

All values are generated from masks: `#` is a digit, `^` an uppercase letter, `~` a lowercase
letter, `%` a hexadecimal digit, `*` a letter or digit, `&` an uppercase letter or digit, and a
trailing `!` the Luhn check digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.pii_candidates import passes_luhn

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WILDCARDS = {
    "#": _DIGITS,
    "^": _LOWER.upper(),
    "~": _LOWER,
    "%": _DIGITS + "abcdef",
    "*": _DIGITS + _LOWER + _LOWER.upper(),
    "&": _DIGITS + _LOWER.upper(),
}

# Context cues that precede certain PII kinds, and distractors that only resemble them.
_PHONE_CUES = "phone: |call me on |mobile |fax |sms to |dial |their number: |about the order, call |text "
_ID_CUES = "SSN: |social security no. |tax id |passport |invoice for tax id "
_BIRTH_DATE_CUES = "born on |date of birth: |DOB |was born in ^~~~~ on "
_DISTRACTOR_CUES = "|~~~ |recalled |a newborn |discard |context |phone about order |no. |born again. Then "

# Ambiguous formats that are PII only in certain contexts.
_PHONE_FORMATS = (
    "##########|0## #### ####|### ### ####|0### ######|07### ######|0# ## ## ## ##|0##/#######"
    "|04## ### ###|0##########|5##-####|0#.##.##.##.##"
)
_ID_FORMATS = "#########|### ## ####|^^ ## ## ## B|^#######|^^######"
_DATE_FORMATS = (
    "19##-0#-1#|1#.0#.19##|#/2#/19##|1# June 19##|April 2#, 20##|1#th of October 19##"
)

# Each template is (PII kind, context cues, value masks). An empty kind marks a hard negative.
_TEMPLATES = (
    (
        "email",
        "|mail: |write to ",
        "~~~~~~~.##@~~~~#.~~~~~~~.com|~~~@~~~~.org|^~~.^~~~~@~~~.net",
    ),
    (
        "email",
        "|contact |ask ",
        "~~~~~ [at] ~~~~ [dot] org|~~~~(at)~~~~~.de|~~.~~~#[at]~~~.com",
    ),
    ("email", "|mail |ask ", "~~~~ at ~~~~~~ dot org|~~~.~~~~~ at ~~~~ dot co dot uk"),
    ("ip", "|client |from IP ", "1##.1##.##.1#|1#.#.#.##|1##.1##.1##.1##"),
    ("ip", "|host |via ", "2001:db8:%%%%::%%%%:%%%|fe80:%%%:%%%%:%:%%:%%%:%:%%"),
    (
        "ip",
        "|to |at ",
        "2a0#:%%%%:%%%%:%%%%::%%%%:%%%%|fd%%::%:%%|260#:%%%:%%%%::%%%%:%%%:%%%%",
    ),
    (
        "card",
        "|card number |paid by ",
        "###############!|5### #### #### ###!|4###-####-####-###!",
    ),
    ("card", "|visa |use ", "37## ###### ####!|4###.####.####.###!"),
    (
        "card",
        "credit card |card no. |charged to ",
        "4###############|5### #### #### ####",
    ),
    (
        "phone",
        "|tel. |try ",
        "+1 (###) ###-####|(###) ###-####|###-###-####|+44 ## #### ####",
    ),
    ("phone", _PHONE_CUES, _PHONE_FORMATS),
    ("phone", _PHONE_CUES, f"###.###.####|(0##) #### ####|{_PHONE_FORMATS}"),
    ("national_id", "|SSN |number ", "###-##-####"),
    ("national_id", _ID_CUES, _ID_FORMATS),
    (
        "iban",
        "|IBAN |transfer to ",
        "DE## #### #### #### #### ##|GB##^^^^##############",
    ),
    ("birth_date", _BIRTH_DATE_CUES, _DATE_FORMATS),
    ("secret", "|key |export ID=", f"AKIA{'&' * 16}|ghp_#{'*' * 35}|sk-#{'*' * 31}"),
    (
        "secret",
        'token = "|secret: |api_key=|Bearer ',
        f"#{'%' * 39}|#{'%' * 17}|#{'*' * 23}",
    ),
    (
        "secret",
        "password=|Password: |pwd = '|passwd: ",
        f"{'%' * 18}|********|~~~~~~~##",
    ),
    (
        "secret",
        "password is |passcode was |PIN is ",
        "~~~~~##|####|^~~#~~$~~#|^~~~^~~~~|######",
    ),
    (
        "name",
        "Mr. |Ms |Dr. |my name is |Full name: |Signed, ",
        "^~~~~|^~~ ^~~~~~~|^~~~~ ^~~-^~~~",
    ),
    ("name", "Dear |Hi |Hello |Regards,\n|Thanks, ", "^~~~~|^~~ ^~~~~~~|^~~~~~~"),
    (
        "address",
        "|lives at |ship to ",
        "## ^~~~ Street|#### ^~~ ^~~~~~ Ave|#a ^~~~~~~ Road",
    ),
    (
        "address",
        "|in |address: ",
        "^~~~~straße ##|## rue de ^~~~~|Calle ^~~~~ #|# ^~~ St",
    ),
    (
        "",
        "file name: |the product name is |Host name: ",
        "^~~~~|^~~ ^~~~~~~|^~~~~ ^~~-^~~~",
    ),
    ("", "Dear |Hi |Hello |Regards,\n", "All|Reader|Friends|Members|The ^~~~~ Team"),
    (
        "",
        "password is |passcode was |password to |PIN is ",
        "~~~~|~~~~~~~~|~~~~-~~~~~~~~~",
    ),
    ("", _DISTRACTOR_CUES, _PHONE_FORMATS),
    ("", _DISTRACTOR_CUES, f"{_ID_FORMATS}|{_DATE_FORMATS}"),
    (
        "",
        "|order |invoice |serial |tracking ",
        "##########|#########|###############1|########",
    ),
    (
        "",
        "ISBN |item |ref. |part ",
        "978-#-###-#####-#|978##########|###-###-####|###-##-####",
    ),
    (
        "",
        "|score |in |total ",
        "19## 19## 20## 20##|## ## ## ## ##|## ### ###|####|#####|###-###",
    ),
    ("", "card game of |credit of |bank, |born in |call ", "####|#####|19##-19##"),
    (
        "",
        "|published |updated on |due ",
        f"20##-0#-1#|1#.0#.20##|20##-0#-1# 1#:##:##|{_DATE_FORMATS}",
    ),
    (
        "",
        "|at |version |release ",
        "1#:##:##|#.#.####.###|1#.#.19###.####|3.##############",
    ),
    (
        "",
        "|commit |checksum |sha1 ",
        f"#{'%' * 39}|#{'%' * 31}|%%%%%%%#-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    (
        "",
        "|see /posts/|model |file ",
        "~~~~-~~~~~~-~~~-20##|~~~~~_~~~~~~_~~~~_#|^^-####-^^^^-####",
    ),
)
_PREFIXES = "|~~~~ ~~ ~~~~~~~ |~~~, ~~~~~~ ~~ ~~~~ ~~~~~~~~ ~~~ ~~~~~. |~~~~~\n"
_SUFFIXES = '| ~~~~ ~~~|. ^~~~|, ~~|"\n~~~| ###### ~~'


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 6_750) -> DataFrame:
    """Generate deterministic rows of `text` and ground-truth `spans` (`kind`, `start`, `end`)."""

    def choose(options: Column, salt: str) -> Column:
        choices = F.split(options, r"\|")
        return choices[F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices))]

    template = F.lit([list(row) for row in _TEMPLATES])[F.col("id") % len(_TEMPLATES)]
    prefix = _fill_wildcards(choose(F.lit(_PREFIXES), "opening"))
    parts_df = spark.range(n_rows, numPartitions=2).select(
        template[0].alias("kind"),
        F.concat(prefix, choose(template[1], "lead")).alias("before"),
        _fill_wildcards(choose(template[2], "value")).alias("value"),
        _fill_wildcards(choose(F.lit(_SUFFIXES), "ending")).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat("before", _with_check_digit(F.col("value")), "after").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )


def _fill_wildcards(mask: Column) -> Column:
    wildcards = F.map_from_arrays(
        F.lit(list(_WILDCARDS)), F.lit(list(_WILDCARDS.values()))
    )

    def fill_char(char: Column, i: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(wildcards, char), char)
        choice_idx = F.pmod(
            F.xxhash64("id", char, i), F.greatest(F.length(alphabet), F.lit(1))
        )
        return F.substring(alphabet, choice_idx.cast("int") + 1, 1)

    return F.concat_ws("", F.transform(F.split(mask, ""), fill_char))


def _with_check_digit(value: Column) -> Column:
    candidates = F.transform(
        F.lit(list(_DIGITS)), lambda d: F.replace(value, F.lit("!"), d)
    )
    valid = F.filter(
        candidates, lambda number: passes_luhn(F.regexp_replace(number, "[^0-9]", ""))
    )
    return F.when(value.endswith("!"), F.get(valid, 0)).otherwise(value)
