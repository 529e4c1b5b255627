"""Binary keyword features extracted from the amenity and infrastructure lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag name -> (list attribute to search, phrase as spelled on listing sites).
KEYWORDS = {
    "kitchen_furniture": ("amenities", "Мебель на кухне"),
    "furniture_in_rooms": ("amenities", "Мебель в комнатах"),
    "washing_machine": ("amenities", "Стиральная машина"),
    "stove": ("amenities", "Плита"),
    "refrigerator": ("amenities", "Холодильник"),
    "dishwasher": ("amenities", "Посудомоечная машина"),
    "tv": ("amenities", "Телевизор"),
    "air_conditioner": ("amenities", "Кондиционер"),
    "microwave": ("amenities", "Микроволновая печь"),
    "internet": ("amenities", "Интернет"),
    "school": ("infrastructure", "Школа"),
    "kindergarten": ("infrastructure", "Детский сад"),
    "shopping_center": ("infrastructure", "Торговый центр"),
    "park": ("infrastructure", "Парк"),
    "fitness": ("amenities", "Фитнес"),
}
LIST_ATTRIBUTES = ("amenities", "infrastructure")


def _contains_phrase_sql(column: str, phrase: str) -> str:
    variants = dict.fromkeys([phrase, phrase.replace(" ", "")])
    return " OR ".join(f"contains({column}, '{variant}')" for variant in variants)


def keyword_flags(prefix: str = "") -> dict[str, Column]:
    """Return a 0/1 column per keyword: 1 if its list contains the phrase, as is or without spaces (case-sensitive)."""
    return {
        prefix
        + flag: F.expr(f"if({_contains_phrase_sql(prefix + attribute, phrase)}, 1, 0)")
        for flag, (attribute, phrase) in KEYWORDS.items()
    }


def pack_flags(prefix: str, attribute: str) -> Column:
    """Pack a list's flags into an integer bitmask (null for a null list). Much cheaper to shuffle than the text."""
    column = prefix + attribute
    bit_exprs = [
        f"if({_contains_phrase_sql(column, phrase)}, {1 << bit}, 0)"
        for bit, (source_attribute, phrase) in enumerate(KEYWORDS.values())
        if source_attribute == attribute
    ]
    return F.expr(f"if({column} IS NULL, NULL, {' | '.join(bit_exprs)})")


def unpack_flags(prefix: str, attribute: str) -> dict[str, Column]:
    """Unpack a list's flags from a bitmask column produced by :func:`pack_flags`."""
    return {
        prefix
        + flag: F.expr(f"coalesce(shiftright({prefix}{attribute}, {bit}) & 1, 0)")
        for bit, (flag, (source_attribute, _)) in enumerate(KEYWORDS.items())
        if source_attribute == attribute
    }
