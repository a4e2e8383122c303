"""Activity-code taxonomy: CNAE divisions, their sections and the sector names.

A CNAE activity code starts with a two-digit division; each division belongs to
a lettered section. Two naming schemes are used on top of the sections: the
names of the external sector census (19 names, anything else is ``Outros``)
and the sectors of interest for scoring (10 names, anything else is ``Outros``).
"""

from __future__ import annotations

# Section letter and the inclusive range of two-digit divisions it covers.
SECTION_DIVISIONS = (
    ("A", 1, 3), ("B", 5, 9), ("C", 10, 33), ("D", 35, 35), ("E", 36, 39),
    ("F", 41, 43), ("G", 45, 47), ("H", 49, 53), ("I", 55, 56), ("J", 58, 63),
    ("K", 64, 66), ("L", 68, 68), ("M", 69, 75), ("N", 77, 82), ("O", 84, 84),
    ("P", 85, 85), ("Q", 86, 88), ("R", 90, 93), ("S", 94, 96), ("T", 97, 97),
    ("U", 99, 99),
)

# Census sector name of each section; sections T and U have none.
CENSUS_SECTOR_NAMES = (
    ("A", "Agricultura e Pecuária"),
    ("B", "Indústria Extrativa"),
    ("C", "Indústria de Transformação"),
    ("D", "Eletricidade e Gás"),
    ("E", "Água e Saneamento"),
    ("F", "Construção"),
    ("G", "Comércio"),
    ("H", "Transporte e Armazenagem"),
    ("I", "Alojamento e Alimentação"),
    ("J", "Informação e Comunicação"),
    ("K", "Atividades Financeiras"),
    ("L", "Atividades Imobiliárias"),
    ("M", "Atividades Profissionais"),
    ("N", "Serviços Administrativos"),
    ("O", "Administração Pública"),
    ("P", "Educação"),
    ("Q", "Saúde e Serviços Sociais"),
    ("R", "Artes e Cultura"),
    ("S", "Outros Serviços"),
)

# Name of each section of interest (the sections that earn sector points).
INTEREST_SECTOR_NAMES = (
    ("C", "Indústria de Transformação"),
    ("F", "Construção"),
    ("G", "Comércio"),
    ("H", "Transporte e Armazenagem"),
    ("I", "Alojamento e Alimentação"),
    ("J", "Informação e Comunicação"),
    ("K", "Atividades Financeiras"),
    ("M", "Atividades Profissionais e Técnicas"),
    ("N", "Serviços Administrativos"),
    ("Q", "Saúde e Serviços Sociais"),
)

OTHER = "Outros"


def division_to_section() -> dict[str, str]:
    """Two-character division text ('01' .. '99') -> section letter."""
    return {
        f"{d:02d}": letter
        for letter, lo, hi in SECTION_DIVISIONS
        for d in range(lo, hi + 1)
    }


def division_to_census_name() -> dict[str, str]:
    """Two-character division text -> census sector name (mapped divisions only)."""
    names = dict(CENSUS_SECTOR_NAMES)
    return {div: names[sec] for div, sec in division_to_section().items() if sec in names}
