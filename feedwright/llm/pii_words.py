"""Word lists for the span model's features. A match is only a signal and never identifies PII on its own."""

# Keywords that typically precede a value, grouped by value type.
CONTEXT_KEYWORDS = {
    "secret": "token secret pass key apikey bearer credential credentials",
    "password": "password passwd pwd passphrase passcode pin",
    "document": "passport licence license",
    "birth": "born birth birthday birthdate dob geboren",
    "phone": "phone tel telephone mobile cell call fax ring dial whatsapp",
    "title": "mr mrs ms miss mx dr prof professor sir officer judge senator president captain herr frau mme sra",
    "greeting": "dear hi hello regards sincerely thanks cheers",
    "name": "name patient customer author attn signed applicant employee",
    "ssn": "ssn security",
    "record": "order invoice commit version build isbn ref ticket serial checksum sha hash",
}

GIVEN_NAMES = """
Aaron Adam Ahmed Aisha Alan Albert Alex Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Ann Anna Anne Anthony
Antonio Barbara Ben Benjamin Betty Bob Brian Carlos Carmen Carol Catherine Charles Chen Chris Christine Christopher
Claire Daniel David Deborah Diana Diego Donald Edward Elena Elizabeth Emily Emma Eric Eva Fatima Francisco Frank Gary
George Grace Hannah Hans Harry Helen Henry Hiroshi Isabel Ivan Jack Jacob James Jane Jason Jean Jennifer Jessica Joe
John Jonathan Jorge Jose José Joseph Joshua Juan Julia Julie Karen Kate Kenneth Kevin Klaus Laura Linda Lisa Lucas
Lucy Luis Manuel Marco Margaret Maria Marie Martin Mary Matthew Mei Michael Michelle Miguel Mike Mohammed Nancy Natalie
Nicholas Nicole Noah Olga Oliver Olivia Omar Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Rahul Raj Rebecca
Richard Robert Rosa Ryan Sam Samuel Sandra Sara Sarah Scott Sofia Sophie Stephen Steve Steven Susan Thomas Tim Tom
Victor Wei William Yuki
"""

MONTHS = "January February March April May June July August September October November December"

# Street name indicators: trailing words, leading words, and five-letter suffixes of single-word names.
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Way Court Place Terrace Square Parkway Close"
STREET_PREFIXES = "rue calle avenida box"
STREET_SUFFIXES = "traße rasse gasse platz allee"

# Words that indicate an organisation, place or group rather than a person.
INSTITUTIONS = """
University College Hospital Foundation Company Inc Ltd Group Bank Public Team Support Service Airport World Everyone
Colleagues Friends Reader Holder
"""

# Name particles, and stop words from several languages.
NAME_PARTICLES = "van von da di del bin"
COMMON_WORDS = """
the of and to in a an is that it for on was as with be by from this or are not we you he she they i my our your his
her their has have will can if all any no but so when there please de la le les el der die das und que en et un
"""
