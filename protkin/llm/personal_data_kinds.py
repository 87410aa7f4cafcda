"""Personal data (PII) entity types and their patterns, validators, gazetteers and context words.

Patterns are anchored to valid match starts and never backtrack into a repetition, so matching time
is linear in the text length, even on long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class EntityType:
    """An entity type's candidate ``pattern`` and labeling function configuration.

    The pattern runs only on text that passes the ``needs`` prefilter: a literal substring, or a
    short regex starting with a character class. ``check`` validates the value's digits and ``form``
    is its strict format. ``head`` and ``tail`` are prefix and suffix gazetteers. ``cues`` and
    ``counter_cues`` are positive and negative context words that precede the value.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    form: str | None = None
    head: str | None = None
    tail: str | None = None
    cues: str | None = None
    counter_cues: str | None = None


def any_of(words: str) -> str:
    """Build a regex alternation from whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_mod97) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# For these types, any match that passes validation is treated as personal data.
RULE_BASED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    EntityType("card", "[0-9](?: ?+[0-9]|-[0-9])++", check=_is_card),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        check=lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# Common given and family names in several languages.
_GIVEN_NAMES = any_of(
    """Ahmed Alice Ana Andrea Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco George Hans James Jane Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mary Matthew
    Michael Michel Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie
    Stefan Susan Thomas Wei William Wolfgang"""
)
_FAMILY_NAMES = any_of(
    """Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer
    Garcia García González Harris Hernandez Ivanov Jackson Johnson Jones Khan Kim Kumar Lee Lewis
    Li Lopez López Martin Martinez Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez
    Robinson Rodriguez Rossi Sánchez Schmidt Schneider Silva Singh Smith Taylor Thompson Wagner
    Walker Wang Weber White Williams Wilson Zhang"""
)
_TITLES = any_of(
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
# Capitalized words that often precede a name but are not part of it.
_LEADING_WORDS = any_of(
    "And Ask But By Call Contact Dear For From Hello Hi In Name Patient The To With"
)
_STREET_TYPES = any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Way"
)
# Access key prefixes used by well-known services.
_KEY_PREFIXES = any_of(
    "AIza AKIA ASIA eyJ gh[oprsu]_ github_pat_ glpat- hf_ sk- sk_live_ xox[abp]-"
)
# Context words that indicate a non-personal identifier, such as an order number.
_ITEM_WORDS = any_of(
    "article barcode build invoice isbn order part ref serial sku tracking version"
)
# Words found in place, organization and document names, and in placeholder values.
NON_PERSON_WORDS = any_of(
    """airport bank city college commons company county example foundation general hospital inc
    institute lake license ltd museum national new public river saint san school states
    university"""
)

_WORD = r"\p{Lu}\p{Ll}++"
_NUMBER_START = r"(?<![\p{L}0-9+]|[0-9][ ./-])"
_NUMBER_END = r"(?![\p{L}0-9]|[ ./-][0-9])"
_HEX = "[0-9A-Fa-f]"

# For these types, matches are only candidates, scored by the labeling functions and classifier.
LEARNED_ENTITY_TYPES = (
    EntityType(
        "name",
        rf"\p{{Lu}}(?=\p{{Ll}})(?<![\p{{L}}0-9].)(?:\p{{Ll}}++(?=[ -]\p{{Lu}})"
        rf"(?<!\b{_TITLES}|\b{_LEADING_WORDS})(?: \p{{Lu}}\.)?(?:[ -]{_WORD}){{1,2}}"
        rf"|(?<=\b{_TITLES}\.? .)\p{{Ll}}++)",
        needs="",
        head=rf"{_GIVEN_NAMES}[ -]",
        tail=rf"(?<!\p{{L}}){_FAMILY_NAMES}",
        cues=rf"(?-i:{_TITLES})|{any_of('author contact dear name named patient regards signed')}",
    ),
    EntityType(
        "spelled_email",
        r"(?<![\w.%+-])[\w.%+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="dot",
        form=r".*[\[(]at[\])].*|.*\W(?:com|de|edu|es|fr|gov|net|org|uk)",
        cues=any_of("contact email mail reach write"),
    ),
    EntityType(
        "address",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{1,5}}(?: {_WORD}){{2,3}}",
        form=rf".* {_STREET_TYPES}(?: .*)?",
        tail=rf" (?:{_STREET_TYPES}|St)",
        cues=any_of("address adresse deliver dirección lives resides ship"),
    ),
    EntityType(
        "birth_date",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}{_NUMBER_END}",
        cues=any_of("birth birthday born dob geboren nacimiento naissance"),
        counter_cues=any_of("posted published released updated version"),
    ),
    EntityType(
        "local_phone",
        rf"(?=[0-9(]){_NUMBER_START}"
        rf"\(?[0-9]{{2,5}}(?:(?:\) ?|[ ./-])[0-9]{{2,8}}){{1,4}}{_NUMBER_END}",
        form=r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-][\d ]{6,9}",
        cues=any_of(
            "call cell fax mobile phone tel telefon teléfono telephone téléphone"
        ),
        counter_cues=_ITEM_WORDS,
    ),
    EntityType(
        "national_id",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END}",
        form=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        cues=any_of("insurance passport security ssn taxpayer"),
        counter_cues=_ITEM_WORDS,
    ),
    EntityType(
        "account",
        r"(?=[0-9]{4})(?<![\p{L}0-9+]|[0-9][.,-])"
        r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{10,19})"
        r"(?![\p{L}0-9])",
        form=r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        cues=any_of(
            "account amex card carte compte cuenta konto mastercard tarjeta visa"
        ),
        counter_cues=_ITEM_WORDS,
    ),
    EntityType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        form=r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE).{13,}",
        cues=any_of("account bank compte cuenta iban konto"),
        counter_cues=_ITEM_WORDS,
    ),
    EntityType(
        "ipv6",
        rf"(?={_HEX}{{1,4}}+:)(?<![\w:]){_HEX}++(?:::?{_HEX}{{1,4}}+){{2,7}}(?![\w:])",
        needs=":",
        form=rf"(?:{_HEX}+:){{7}}{_HEX}+|[23fF]{_HEX}{{3}}(?=:).*::.*",
        cues=any_of("address client host ip ipv6"),
    ),
    EntityType(
        "password",
        r"(?<=[:=] ?[\"']?)(?<=(?i:password|passwd) ?[:=] ?[\"']?)[^\s\"',;]{6,}+",
        needs="[Pp](?i:assw)",
        form=r"(?=.*[0-9]).*\p{L}.*",
        cues=any_of("passwd password"),
    ),
    EntityType(
        "secret",
        r"(?=[\w+/-]{16})(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++={0,2}",
        form=rf"{_KEY_PREFIXES}[\w-]{{16,}}",
        head=_KEY_PREFIXES,
        cues=any_of("apikey auth bearer credential key passwd password secret token"),
        counter_cues=any_of("checksum commit digest hash md5 revision sha sha1 sha256"),
    ),
)

ENTITY_TYPES = RULE_BASED_ENTITY_TYPES + LEARNED_ENTITY_TYPES
