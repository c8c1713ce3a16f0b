"""Hand-written PII samples with entities annotated as ``‹kind value›``. All people and credentials are fictitious."""

from __future__ import annotations

import re
from collections.abc import Iterator

from feedwright.llm.pii_patterns import Span

_ANNOTATED_SAMPLES = """
Yesterday Mr ‹person Smith› returned the keys, and Mrs ‹person Okonkwo› countersigned.
Dear ‹person Maria Gonzalez›, your parcel is waiting at ‹address 48 Harbour Road› until Friday.
The minutes were taken by ‹person Peter Lindqvist› and approved without changes.
Please forward this to Dr ‹person Amara Nwosu› before the board meets.
Hi ‹person Tobias›, could you look at the failing build?
Our new accountant, ‹person Susan McAllister›, starts on Monday.
According to Professor ‹person Takahashi›, the results were inconclusive.
Applicant name: ‹person Ngozi Adeyemi›; date of birth: ‹birthdate 14/02/1988›.
She was born on ‹birthdate October 9, 1954› in a small fishing town.
He moved to ‹address 1600 Willow Creek Drive› last spring.
Deliveries go to ‹address 221B Baker Street›, second floor.
You can reach the front desk at ‹phone 212-555-0187› during office hours.
My mobile is ‹phone 07700 900123›, text me when you land.
For emergencies dial ‹phone (303) 555-0199› and ask for the duty nurse.
Phone ‹phone 020 7946 0018› to book a table.
The form lists the SSN as ‹ssn 219-09-9999›, which seems wrong.
Transfer the deposit to ‹iban GB82 WEST 1234 5698 7654 32› by the end of May.
Rent is paid into ‹iban NL91ABNA0417164300› every month.
Mail me: ‹email kim [at] example [dot] net› (no attachments).
Questions go to ‹email helpdesk at example dot org› as usual.
The probe came from ‹ip 2001:db8:85a3::8a2e:370:7334› shortly after midnight.
They typed ‹card 4111.1111.1111.1111› into the comment box.
export AWS_SECRET_ACCESS_KEY=‹secret wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY›
The wifi password is ‹secret Sunflower2024› if you need it.
curl -H "Authorization: Bearer ‹secret 9f8e7d6c5b4a39281706f5e4d3c2b1a0›" https://example.org/v1
db.connect(user="app", password="‹secret hunter2›")
client_secret: ‹secret Zx81kLmQ0pWv7TnR4sYb›
I pasted ‹secret ghp_a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8› into the chat by mistake.
Witness statement of ‹person Laura J. Whitfield›, taken at the station.
Ask ‹person Ahmed Haddad› or Ms. ‹person O'Brien› for a visitor badge.
The lease was signed by ‹person Ingrid Solberg› in March.
Our neighbour ‹person Zoltan Feher› keeps bees.
The New York Stock Exchange closed 1.4% higher on 12 March 2021.
This program is free software under the GNU General Public License, version 3.
The key to good bread is patience, and the secret ingredient is time.
Reset your password using the link that we sent on 2024-05-17.
Order 20481177 weighs 12.5 kg and ships in 3 to 5 days.
2024-03-08 14:02:11,532 WARN [worker-7] retry 3 of 5 took 1204ms status=503
17,0.4312,88213,-12.75,2019,4.0e3,55
"""


def iter_labeled_samples() -> Iterator[tuple[str, list[Span]]]:
    for text in _ANNOTATED_SAMPLES.strip().split("\n"):
        spans = []
        while match := re.search(r"‹(\w+) (.+?)›", text):
            spans.append(Span(match[1], match.start(), match.start() + len(match[2])))
            text = text[: match.start()] + match[2] + text[match.end() :]
        yield text, spans
