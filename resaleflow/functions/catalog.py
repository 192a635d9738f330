"""Fixed vocabularies of the marketplace domain: models, colours, phrases.

These values define what the extraction and risk jobs recognise. Lists are in
the order they are tried; where order decides a winner (colours, condition
tiers) the first entry wins.
"""

from __future__ import annotations

# Release year per model family.
MODEL_YEAR: dict[str, int] = {
    "iPhone SE": 2020,
    "iPhone 11": 2019, "iPhone 11 Pro": 2019, "iPhone 11 Pro Max": 2019,
    "iPhone 12 mini": 2020, "iPhone 12": 2020, "iPhone 12 Pro": 2020, "iPhone 12 Pro Max": 2020,
    "iPhone 13 mini": 2021, "iPhone 13": 2021, "iPhone 13 Pro": 2021, "iPhone 13 Pro Max": 2021,
    "iPhone 14": 2022, "iPhone 14 Plus": 2022, "iPhone 14 Pro": 2022, "iPhone 14 Pro Max": 2022,
    "iPhone 15": 2023, "iPhone 15 Plus": 2023, "iPhone 15 Pro": 2023, "iPhone 15 Pro Max": 2023,
    "iPhone 16": 2024, "iPhone 16 Plus": 2024, "iPhone 16 Pro": 2024, "iPhone 16 Pro Max": 2024,
}

# Canonical colour -> spellings (Spanish and English), tried in this order.
COLOR_SYNONYMS: dict[str, list[str]] = {
    "graphite": ["graphite", "grafito"],
    "silver": ["silver", "plata", "plateado"],
    "gold": ["gold", "dorado", "oro"],
    "sierra_blue": ["sierra blue", "azul sierra", "azul alpino"],
    "blue": ["blue", "azul"],
    "green": ["green", "verde", "alpine green", "verde alpino"],
    "pink": ["pink", "rosa"],
    "red": ["red", "rojo", "product red"],
    "black": ["black", "negro", "midnight", "medianoche", "space gray", "gris espacial"],
    "white": ["white", "blanco", "starlight", "blanco estrella"],
    "purple": ["purple", "morado", "purpura", "deep purple", "lila", "lavanda"],
    "yellow": ["yellow", "amarillo"],
    "gray": ["gray", "grey", "gris"],
    "titanium": ["titanium", "titanio", "natural titanium", "titanio natural",
                 "blue titanium", "white titanium", "black titanium"],
}

# (synonym, canonical colour) pairs in trial order.
COLOR_CHOICES: list[tuple[str, str]] = [(syn, canon) for canon, syns in COLOR_SYNONYMS.items() for syn in syns]

# Condition grade -> phrases, from best (4) to worst (0); the first tier with a match wins.
CONDITION_TIERS: list[tuple[int, list[str]]] = [
    (4, ["precintado", "sin estrenar", "sin abrir", "nuevo a estrenar", "impecable",
         "perfecto estado", "como nuevo a estrenar"]),
    (3, ["como nuevo", "seminuevo", "semi nuevo", "casi nuevo", "muy buen estado",
         "estado inmejorable", "excelente estado"]),
    (2, ["buen estado", "bien cuidado", "buen aspecto", "usado pero", "funciona perfectamente"]),
    (1, ["usado", "con uso", "señales de uso", "senales de uso", "marcas de uso",
         "algun rasguno", "algún rasguño"]),
    (0, ["para piezas", "no funciona", "averiado", "roto", "defectos", "pantalla rota",
         "para reparar"]),
]

# Keywords of the three listing flags.
BOX_WORDS = ["caja", "embalaje", "con su caja", "boxed"]
WARRANTY_WORDS = ["garantia", "garantía", "warranty", "factura"]
ACCESSORY_WORDS = ["cargador", "cable", "auriculares", "funda", "accesorios"]

# Title phrases that mark an accessory, spare part or wanted post.
ACCESSORY_PHRASES: list[str] = [
    "funda", "carcasa", "protector", "cristal templado", "mica",
    "soporte", "adaptador", "dock", "base de carga",
    "despiece", "repuesto", "para piezas", "placa base",
    "tapa trasera", "lcd", "solo pantalla", "pantalla para",
    "busco", "permuta",
    "case for", "cover for", "screen protector", "tempered glass",
    "charger for", "cable for", "for iphone", "replacement", "lcd screen",
    "back cover", "battery for", "otterbox", "wallet case",
]

# First title words that mark a spare part.
PART_FIRST_WORDS: list[str] = [
    "pantalla", "bateria", "tapa", "camara", "lente", "flex",
    "placa", "conector", "modulo", "altavoz", "cristal",
]

# Risk phrase lists, matched in lower-cased, not accent-folded text.
DAMAGE_PHRASES: list[str] = [
    "para piezas", "para repuesto", "no funciona", "no enciende", "averiado",
    "roto", "rota", "pantalla rota", "para reparar", "no repara",
    "placa danada", "placa dañada", "no operativo", "para despiece",
    "icloud bloqueado", "bloqueado por icloud", "cuenta icloud",
]
NO_BOX_PHRASES: list[str] = ["sin caja", "caja perdida", "no tengo caja", "sin su caja"]
SUSPICIOUS_PHRASES: list[str] = [
    "western union", "transferencia bancaria", "envio urgente", "envío urgente",
    "solo hoy", "fuera de wallapop", "whatsapp", "telegram", "pago por adelantado",
    "bizum directo", "urge vender", "regalo", "100% original garantizado",
]

# Market tier per lower-cased city; any other city is tier 3.
CITY_TIER: dict[str, int] = {
    "madrid": 1, "barcelona": 1,
    "valencia": 2, "sevilla": 2, "zaragoza": 2, "malaga": 2,
}

# City order in which a URL lookup prefers matching listings.
LOOKUP_CITY_ORDER: list[str] = ["madrid", "barcelona", "valencia", "sevilla", "bilbao", "malaga"]
