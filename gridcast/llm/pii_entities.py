"""PII entity types, with their detection patterns and surrogate generators.

All logic is built from Column expressions. A *mention* is an entity as it appears in a text. Its
*identity* is the normalised form shared by all its mentions. Surrogates are generated per identity.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by script and gender.
GIVEN_NAMES = tuple(
    line.split()
    for line in (
        "Alice Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Giulia Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan",
        "Andreas Antonio Carlos Daniel David François George Hans James Javier John José Klaus "
        "Louis Luca Lukas Marco Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    )
)

# Titles that precede a name, and gender-specific surname suffixes.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta".split()
)
_GENDERED_ENDINGS = (
    "ова ева ина ская ский ов ев ин ου ος ης ας ova eva ska ski ov ev".split()
)

# Street suffixes used in English addresses.
_STREET_TYPES = "Avenue Ave Boulevard Blvd Lane Road Rd Street St".split()

# Replacement characters come from the same alphabet: digits, or vowels or consonants per script.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäåèéêëìíîïòóôöøùúûü",
    "аеёиоуыэюяіїє",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

_WORD_CHARACTERS = r"\p{Lu}\p{Ll}0-9_"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_HEX_GROUP = f"(?::{_HEX}{{1,4}}+)"
_KEY_PREFIX = "AKIA|ASIA|gh[opsu]_|sk[-_](?:live_|test_)?|xox[abp]-"

# A match never starts inside a word. The cheap ASCII lookbehind rejects most positions first.
WORD_START = rf"(?<![a-z])(?<![{_WORD_CHARACTERS}])"
WORD_END = rf"(?![{_WORD_CHARACTERS}])"


@dataclass(frozen=True)
class EntityType:
    """Detection and replacement rules for one type of PII.

    ``draw(identity, seed, extra)`` generates a surrogate identity, which may grow by ``extra`` if
    the format has too few values. ``dress(surrogate, mention)`` formats it to match the mention.
    ``context`` is a lookbehind required before a mention, and ``is_valid`` validates its identity.
    """

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    draw: Callable[[Column, Column, Column], Column]
    dress: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    context: str = ""


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of names that follow a title or start with a known given name."""
    given_names = "|".join(name for names in GIVEN_NAMES for name in names)
    title = rf"(?:(?:{'|'.join(_TITLES)})\.? )"
    start = rf"(?:{title}++|(?=(?:{given_names}) {_CAPITALISED}))"
    pattern = rf"{WORD_START}(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){start}"
    # A name ends at its last capitalised word, or just before the next name's title.
    words = rf"({_CAPITALISED}(?: (?!{title}{_CAPITALISED}){_CAPITALISED})*+)"
    names = F.regexp_extract_all(text, F.lit(pattern + words))
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, " ")))
    )


def _seeded_int(seed: Column, position: Column | int, modulus: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(modulus)).cast("int")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _randomize_characters(text: Column, seed: Column, is_hex: bool = False) -> Column:
    """Replace each letter and digit of lowercase text with a random one from the same alphabet."""

    def randomize_character(character: Column, position: Column) -> Column:
        alphabet = F.when(F.lit(is_hex) & character.between("a", "f"), "abcdef")
        for letters in _ALPHABETS:
            alphabet = alphabet.when(F.contains(F.lit(letters), character), letters)
        is_other_letter = character.rlike(r"[\p{L}&&[^\p{IsCyrillic}\p{IsGreek}]]")
        alphabet = alphabet.when(is_other_letter, _ALPHABETS[2]).otherwise(character)
        return F.substr(
            alphabet, _seeded_int(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )

    return _map_characters(text, randomize_character)


def _make_infix_generator(
    prefix_pattern: str, suffix_pattern: str
) -> Callable[[Column, Column, Column], Column]:
    """Build a generator that keeps the matched prefix and suffix and randomizes the rest.

    The randomized part is lengthened by ``extra`` characters.
    """

    def generate(identity: Column, seed: Column, extra: Column) -> Column:
        prefix, infix, suffix = (
            F.regexp_extract(
                identity, f"(?i)^({prefix_pattern})(.+?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        padded = F.concat(
            infix, F.repeat(F.regexp_extract(infix, r"[\p{L}0-9]", 0), extra)
        )
        # Check for hex once rather than per character, to keep runtime linear in the entity length.
        as_hex = F.when(
            infix.rlike("^[0-9a-f]{16,}+$"),
            _randomize_characters(padded, seed, is_hex=True),
        )
        return F.concat(
            prefix, as_hex.otherwise(_randomize_characters(padded, seed)), suffix
        )

    return generate


def _match_case(surrogate: Column, mention: Column) -> Column:
    def copy_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(F.split(surrogate, ""), F.split(mention, ""), copy_case), ""
    )


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _match_format(surrogate: Column, mention: Column) -> Column:
    """Replace the mention's letters and digits from the right, keeping a leading country code."""

    def replace_character(character: Column, position: Column) -> Column:
        remaining = F.length(_strip_separators(F.substr(mention, position + 1)))
        is_replaced = character.rlike("[0-9A-Z]") & (remaining <= F.length(surrogate))
        return F.when(is_replaced, F.substr(surrogate, -remaining, F.lit(1))).otherwise(
            character
        )

    return _map_characters(mention, replace_character)


def _generate_digits(identity: Column, seed: Column, extra: Column) -> Column:
    """Randomize all digits but the first, which identifies the type of line, card or issuer."""
    return F.concat(
        F.substring(identity, 1, 1),
        _randomize_characters(F.substr(identity, F.lit(2)), seed),
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _generate_card_number(identity: Column, seed: Column, extra: Column) -> Column:
    payload = F.left(_generate_digits(identity, seed, extra), F.length(identity) - 1)
    return F.concat(
        payload,
        F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _generate_iban(identity: Column, seed: Column, extra: Column) -> Column:
    country = F.substring(identity, 1, 2)
    account = F.upper(
        _randomize_characters(F.lower(F.substr(identity, F.lit(5))), seed)
    )
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ipv4_address(identity: Column, seed: Column, extra: Column) -> Column:
    """Randomize each octet, preserving its digit count unless ``extra`` is positive."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        new_octet = F.when(extra > 0, _seeded_int(seed, position, 256))
        for width, (min_value, count) in enumerate([(1, 9), (10, 90), (100, 155)], 1):
            new_octet = new_octet.when(
                F.length(octet) == width, min_value + _seeded_int(seed, position, count)
            )
        return new_octet.cast("string")

    return F.array_join(F.transform(F.split(identity, r"\."), randomize_octet), ".")


def _generate_hex_address(identity: Column, seed: Column, extra: Column) -> Column:
    """Randomize all hex groups but the first, which identifies the type of network or device."""
    prefix = F.substring_index(identity, ":", 1)
    return F.concat(
        prefix,
        _randomize_characters(
            F.substr(identity, F.length(prefix) + 1), seed, is_hex=True
        ),
    )


def _generate_street_address(identity: Column, seed: Column, extra: Column) -> Column:
    """Randomize the house number (no leading zero) and street name, keeping the street type."""
    return F.regexp_replace(
        _make_infix_generator("", " [a-z]+")(identity, seed, extra), "^0", "1"
    )


def _generate_name(identity: Column, seed: Column, extra: Column) -> Column:
    """Replace a known given name with another of the same gender and script.

    Any other name is randomized, preserving its gendered suffix.
    """
    candidates = []
    for names in GIVEN_NAMES:
        pool = F.split(F.lit(" ".join(names).lower()), " ")
        position = F.array_position(pool, identity).cast("int")
        replacement = F.get(
            pool, (position + _seeded_int(seed, 0, len(names) - 1)) % len(names)
        )
        candidates.append(F.when(position > 0, replacement))
    generate_synthetic = _make_infix_generator(
        "", f"(?<=..)(?:{'|'.join(_GENDERED_ENDINGS)})|"
    )
    return F.coalesce(*candidates, generate_synthetic(identity, seed, extra))


def is_given_name(type_name: Column, identity: Column) -> Column:
    """Check whether an entity is a name in ``GIVEN_NAMES``, which also supplies its surrogate."""
    return (type_name == "name") & identity.isin(
        [name.lower() for names in GIVEN_NAMES for name in names]
    )


# If several types match at the same position, the first wins. ``extract_name_words`` detects names.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"[{_WORD_CHARACTERS}][{_WORD_CHARACTERS}.%+-]{{0,63}}+@"
        rf"(?:[{_WORD_CHARACTERS}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
        F.lower,
        _make_infix_generator("", r"\.[^.]+"),
        _match_case,
    ),
    EntityType(
        "iban",
        "[A-Z]{2}[0-9]{2}"
        "(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})",
        _strip_separators,
        _generate_iban,
        _match_format,
        lambda iban: _iban_remainder(iban) == 1,
    ),
    EntityType(
        "card",
        "[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _strip_separators,
        _generate_card_number,
        _match_format,
        lambda digits: _luhn_remainder(digits) == 0,
    ),
    EntityType(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _strip_separators,
        _generate_digits,
        _match_format,
    ),
    EntityType(
        "ip_address",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
        F.lower,
        _generate_ipv4_address,
        _match_case,
        context=r"(?<![0-9]\.)",
    ),
    EntityType(
        "ipv6_address",
        f"(?:[23]{_HEX}{{3}}|[Ff][C-Ec-e]{_HEX}{{2}})(?=:[:A-Fa-f]{{0,34}}+[0-9])"
        f"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        F.lower,
        _generate_hex_address,
        _match_case,
    ),
    EntityType(
        "mac_address",
        f"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
        F.lower,
        _generate_hex_address,
        _match_case,
    ),
    EntityType(
        "street_address",
        f"[1-9][0-9]{{0,4}}+(?: {_CAPITALISED}){{1,3}} (?:{'|'.join(_STREET_TYPES)})",
        F.lower,
        _generate_street_address,
        _match_case,
    ),
    EntityType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}",
        lambda mention: F.right(_strip_separators(mention), F.lit(10)),
        _generate_digits,
        _match_format,
    ),
    EntityType(
        "api_key",
        f"(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,}}+",
        F.lower,
        _make_infix_generator(_KEY_PREFIX, ""),
        _match_case,
    ),
    EntityType(
        "secret",
        # Not possessive: a token that runs into a non-ASCII word ends at the separator before it.
        "(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}",
        F.lower,
        _make_infix_generator("", ""),
        _match_case,
        context=r"""(?<=[:="'] ?)(?<=(?i:token|secret|password|key)["']? ?[:=] ?["']?)""",
    ),
    EntityType("name", _CAPITALISED, F.lower, _generate_name, _match_case),
)


def detect_entity_type(mention: Column) -> Column:
    """Return the name of the first entity type whose pattern matches the whole mention."""
    type_names = (
        F.when(mention.rlike(f"^(?:{entity_type.pattern})$"), entity_type.name)
        for entity_type in ENTITY_TYPES
    )
    return F.coalesce(*type_names)


def dispatch_by_entity_type(
    type_name: Column, build_expr: Callable[[EntityType], Column]
) -> Column:
    """Build a CASE WHEN that selects the expression for the entity type named by ``type_name``."""
    cases = [
        (type_name == entity_type.name, build_expr(entity_type))
        for entity_type in ENTITY_TYPES
    ]
    return reduce(lambda acc, case: acc.when(*case), cases, F)
