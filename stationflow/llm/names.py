"""Person and street name reference data for PII detection and surrogate generation."""

# Titles that mark the following capitalised words as a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа Κυρία".split(), "female"
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), "male"
    ),
    **dict.fromkeys("Mx Dr Prof".split()),
}

# Surname particles, as in "van der Berg".
NAME_PARTICLES = "al bin da de del della den der di du ibn la le van von".split()

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Priya "
        "Sabine Sarah Sophie Susan"
    ).split(),
    ("LATIN", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans Henry Jacques "
        "James Javier John Joseph José Juan Klaus Luis Michael Miguel Paul Peter Pierre Richard "
        "Robert Stefan Thomas William"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Άννα Γεωργία Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Suffixes that make a generated word resemble a given name, by script and gender.
GIVEN_NAME_ENDINGS = {
    ("LATIN", "female"): "ella etta ina issa".split(),
    ("LATIN", "male"): "ando ard bert us".split(),
    ("CYRILLIC", "female"): "ана ина ия".split(),
    ("CYRILLIC", "male"): "ей ий имир".split(),
    ("GREEK", "female"): "ία ίνα ούλα".split(),
    ("GREEK", "male"): "άκης έας ιος".split(),
}

# Name suffixes that indicate gender, longest first.
GENDERED_ENDINGS = (
    *"dóttir skaya ova ová eva ska ski sky ov ev a".split(),
    *"ская ский овна евна ович евич ова ева ина ов ев ин а я".split(),
    *"πούλου πουλος ου ος ης ας η α".split(),
)

# Street types, by position in the address: "12 Elm Road", "12 rue Basse", "Calle Mayor 12" and
# "Gartenweg 12".
STREET_TYPES_AFTER_NAME = (
    "Street St Avenue Ave Road Rd Lane Boulevard Blvd Drive Terrace".split()
)
STREET_TYPES_AFTER_NUMBER = "rue avenue boulevard chemin allée impasse quai".split()
STREET_TYPES_BEFORE_NAME = "Calle Avenida Paseo Plaza Camino".split()
STREET_TYPES_WITHIN_NAME = "straße strasse gasse weg allee platz".split()
# Particles between the street type and the street name.
STREET_PARTICLES = "de del des du la las los".split()

# Consonants and vowels used to generate pronounceable words, by script.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфх", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
