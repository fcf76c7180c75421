"""Reference data for personal names in the Latin, Cyrillic and Greek scripts."""

import unicodedata
from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A script's letters for name generation, common given names and suffixes by gender, and family name suffixes."""

    consonants: str
    vowels: str
    given: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: list[str]


SCRIPTS = {
    "LATIN": Script(
        "bdfghklmnprstvz",
        "aeiou",
        {
            "female": """alice amélie anna barbara carmen catherine charlotte claire elena elizabeth emily emma fatima
                hannah helen ingrid isabel jane jennifer jessica julia karen katrin laura linda lisa lucía margaret
                maria marie mary maría monika nathalie olivia patricia priya sabine sarah sofia sophie susan
                ursula""".split(),
            "male": """ahmed alejandro andreas andrew antonio carlos charles christopher daniel david françois george
                hans jacques james javier john jorge joseph josé juan jürgen klaus luis matthew michael miguel mohammed
                nicolas pablo paul pedro peter pierre rahul richard robert stefan thomas william wolfgang""".split(),
        },
        {"female": ["a", "ina", "ella"], "male": ["o", "us", "ard"]},
        ["dóttir", "son", "ska", "ski", "ová", "ova", "ov"],
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            "female": "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
            "male": "александр алексей андрей борис владимир дмитрий иван максим михаил николай павел сергей".split(),
        },
        {"female": ["а", "ина", "ия"], "male": ["ей", "ан", "имир"]},
        ["ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин"],
    ),
    "GREEK": Script(
        "βγδζθκλμνπρτφχ",
        "αειο",
        {
            "female": "αικατερίνη άννα βασιλική γεωργία δήμητρα ελένη ιωάννα μαρία σοφία".split(),
            "male": "βασίλειος γεώργιος γιάννης γιώργος δημήτρης ιωάννης κωνσταντίνος νίκος παναγιώτης".split(),
        },
        {"female": ["ία", "ένη"], "male": ["ιος", "ίας"]},
        ["όπουλος", "οπούλου", "άκης", "άκη", "ος", "ου", "ης", "ας", "η", "α"],
    ),
}
# Honorifics, grouped by implied gender.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta госпожа Госпожа г-жа κυρία".split(),
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor господин Господин г-н κύριος".split(),
    "unknown": "Dr Prof Professor Mx доктор".split(),
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
GENDER_OF_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names
}


def detect_script(letter: str) -> Script:
    """Return the script of a letter, defaulting to Latin for unsupported scripts."""
    return SCRIPTS.get(unicodedata.name(letter, "LATIN").split()[0], SCRIPTS["LATIN"])
