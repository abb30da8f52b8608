"""Alphabets and common names for each writing system, used to detect and generate person names."""

from __future__ import annotations

from dataclasses import dataclass

# Roles of a word within a name. Cyrillic and Greek family names have a separate feminine form.
FEMALE = "female"
MALE = "male"
FAMILY = "family"
FEMALE_FAMILY = "female_family"


@dataclass(frozen=True)
class Script:
    """A script's lower-case letters, plus the common names and synthetic-name suffix for each name role."""

    vowels: str
    consonants: str
    names: dict[str, str]
    endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        vowels="aeiou",
        consonants="bcdfghjklmnpqrstvwxyz",
        names={
            FEMALE: "alice anna camille carmen charlotte claire claudia elizabeth emily emma isabel jennifer jessica "
            "julia katharina laura linda lucía maria marie mary maría olivia patricia sabine sarah sophie susan",
            MALE: "andreas antonio carlos daniel david françois george jacques james javier john josé joseph juan "
            "klaus louis michael miguel nicolas paul peter pierre richard robert stefan thomas william wolfgang",
            FAMILY: "becker bernard brown davies dubois fernández fischer garcía gonzález hoffmann johnson jones "
            "lambert laurent lópez martínez miller moreau müller pérez sánchez schmidt smith taylor weber wilson",
        },
        endings={FEMALE: "na", MALE: "no", FAMILY: "son"},
    ),
    "Cyrillic": Script(
        vowels="аеиоуыэюя",
        consonants="бвгджзйклмнпрстфхцчшщ",
        names={
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            FAMILY: "волков иванов козлов кузнецов морозов петров смирнов соколов",
            FEMALE_FAMILY: "волкова иванова козлова кузнецова морозова петрова смирнова соколова",
        },
        endings={FEMALE: "на", MALE: "слав", FAMILY: "нов", FEMALE_FAMILY: "нова"},
    ),
    "Greek": Script(
        vowels="αεηιουω",
        consonants="βγδζθκλμνξπρστφχψ",
        names={
            FEMALE: "αγγελική βασιλική δήμητρα ελένη κατερίνα μαρία σοφία",
            MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος",
            FAMILY: "βλάχος δημόπουλος μακρής παπαδάκης παπαδόπουλος",
            FEMALE_FAMILY: "βλάχου δημοπούλου μακρή παπαδάκη παπαδοπούλου",
        },
        endings={FEMALE: "νία", MALE: "νός", FAMILY: "δάκης", FEMALE_FAMILY: "δάκη"},
    ),
}

# Matches the last letter of a feminine Cyrillic or Greek family name.
FEMALE_FAMILY_ENDING = "[аяαάηήυύ]$"

# Honorific patterns, keyed by the role they imply for the following name.
TITLES = {
    FEMALE: r"(?:Mrs|Ms|Mme|Sra)\.?|Miss|Frau|Madame|Señora",
    MALE: r"(?:Mr|Sr)\.?|Herr|Monsieur|Señor",
    FAMILY: r"(?:Dr|Prof)\.",
}


def given_names(gender: str) -> list[str]:
    """Return the known lower-case given names for ``gender`` across all scripts."""
    return [
        name for script in SCRIPTS.values() for name in script.names[gender].split()
    ]
