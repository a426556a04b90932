"""Default catalog profile: dictionaries, palette, headers and publishing settings.

Every operator takes these as parameters so another marketplace or language can be
plugged in; the values below are the stone-slab profile the pipeline was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Stone-type keywords in priority order (keyword, label). The first keyword found in a
# name decides, whatever its position in the name.
STONE_TYPES: tuple[tuple[str, str], ...] = (
    ("Marble", "Мрамор"),
    ("Granite", "Гранит"),
    ("Onyx", "Оникс"),
    ("Quartzite", "Кварцит"),
    ("Sodalite", "Содалит"),
    ("Macaubas", "Макаубас"),
)

# Colour keywords in priority order (keyword, label). "Semi White" can never win because
# "White" is tested first; that priority is part of the rule.
COLOR_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("White", "Белый"),
    ("Blue", "Синий"),
    ("Grey", "Серый"),
    ("Beige", "Бежевый"),
    ("Green", "Зеленый"),
    ("Multicolor", "Многоцветный"),
    ("Gold", "Золотой"),
    ("Brown", "Коричневый"),
    ("Silver", "Серебряный"),
    ("Purple", "Фиолетовый"),
    ("Black", "Черный"),
    ("Semi White", "Полубелый"),
    ("Bordeaux", "Бордовый"),
    ("Red", "Красный"),
    ("Lilac", "Лиловый"),
    ("Pink", "Розовый"),
)

# Palette anchors in profile order (label, (r, g, b)). A pixel takes the label of the
# nearest anchor by squared RGB distance; the earlier anchor wins a tie.
PALETTE: tuple[tuple[str, tuple[int, int, int]], ...] = (
    ("Белый", (240, 240, 240)),
    ("Белый", (255, 255, 255)),
    ("Синий", (0, 0, 255)),
    ("Синий", (70, 130, 180)),
    ("Серый", (128, 128, 128)),
    ("Серый", (169, 169, 169)),
    ("Бежевый", (245, 245, 220)),
    ("Бежевый", (222, 184, 135)),
    ("Зеленый", (0, 128, 0)),
    ("Зеленый", (34, 139, 34)),
    ("Многоцветный", (255, 0, 255)),
    ("Золотой", (255, 215, 0)),
    ("Золотой", (255, 223, 0)),
    ("Коричневый", (139, 69, 19)),
    ("Коричневый", (160, 82, 45)),
    ("Серебряный", (192, 192, 192)),
    ("Фиолетовый", (128, 0, 128)),
    ("Фиолетовый", (75, 0, 130)),
    ("Черный", (0, 0, 0)),
    ("Полубелый", (245, 245, 245)),
    ("Бордовый", (128, 0, 0)),
    ("Красный", (255, 0, 0)),
    ("Лиловый", (221, 160, 221)),
    ("Розовый", (255, 182, 193)),
)

# CSV hand-over headers (English column, header in the file), in canonical column order.
CSV_HEADERS: tuple[tuple[str, str], ...] = (
    ("date_received", "Дата получения"),
    ("site_name", "Сайт"),
    ("name", "Название"),
    ("stone_type", "Тип камня"),
    ("color", "Цвет камня"),
    ("availability", "Наличие (㎡)"),
    ("thickness", "Толщина, (мм)"),
    ("thickness_deviation", "Отклонение толщины, (мм)"),
    ("price", "Цена (USD/㎡)"),
    ("card_url", "Ссылка на карточку"),
    ("image_url", "URL картинки"),
    ("image_link", "Ссылка на изображение"),
)

# Canonical column order of the processed catalog.
CATALOG_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CSV_HEADERS)

# Column types of the processed catalog.
CATALOG_TYPES: dict[str, str] = {
    "date_received": "timestamp_ntz",
    "site_name": "string",
    "name": "string",
    "stone_type": "string",
    "color": "string",
    "availability": "double",
    "thickness": "double",
    "thickness_deviation": "double",
    "price": "double",
    "card_url": "string",
    "image_url": "string",
    "image_link": "string",
}

# The three target tables, each keyed by ID.
TABLE_SPLIT: dict[str, tuple[str, ...]] = {
    "images": ("ID", "image_url", "image_link"),
    "main": ("ID", "name", "stone_type", "color", "price", "card_url", "site_name", "date_received"),
    "details": ("ID", "availability", "thickness", "thickness_deviation"),
}

# Load order of the target tables.
LOAD_ORDER: tuple[str, ...] = ("images", "main", "details")

# Label removed from the thickness text (full-width colon U+FF1A).
THICKNESS_LABEL = "Thickness："

DEFAULT_RUN_TS = "2026-12-15 10:00:00"


@dataclass(frozen=True)
class Profile:
    """Everything site- or language-specific that the operators need."""

    stone_types: tuple[tuple[str, str], ...] = STONE_TYPES
    color_keywords: tuple[tuple[str, str], ...] = COLOR_KEYWORDS
    palette: tuple[tuple[str, tuple[int, int, int]], ...] = PALETTE
    csv_headers: tuple[tuple[str, str], ...] = CSV_HEADERS
    thickness_label: str = THICKNESS_LABEL
    endpoint: str = "https://objects.example.net"
    bucket: str = "slab-photos"
    key_prefix: str = "images/"
    key_suffix: str = ".jpg"
    image_size: int = 50
    max_upload_attempts: int = 3
    table_split: dict = field(default_factory=lambda: dict(TABLE_SPLIT))
    load_order: tuple[str, ...] = LOAD_ORDER

    @property
    def link_prefix(self) -> str:
        return f"{self.endpoint}/{self.bucket}/"


DEFAULT_PROFILE = Profile()
