"""Hand-written sentences with PII annotated as «kind:text». All names and numbers are fictitious."""

import re

ANNOTATED_SENTENCES = """\
Questions about the lease should go to «email:maria at fernhill dot org» before Friday.
The old list owner was «email:jkim [at] lakeside [dot] edu», but that bounces now.
I forwarded everything to «email:t.okafor@brightmail.com» last night.
If nobody answers, try the night desk on «phone:(312) 555-0187» instead.
Her sister left «phone:646-555-0142» on a sticky note.
The London office moved and is now reached under «phone:+44 20 7946 0958».
Our logs show repeated logins by «ip:2001:db8::7» during the outage.
The printer announces itself as «ip:fe80::1c2a:9bff:fe41:77d0» on the guest network.
Somebody at «ip:203.0.113.54» kept scraping the catalogue.
They charged «card:4111 1111 1111 1111» twice for the same room.
The refund went back to «card:5500005555555559» after a week.
The form still showed «national_id:219-09-9999» in the top corner.
Put SMTP_PASSWORD=«secret:Tr0ub4dor&3x» into the environment file.
The wiki says the router password is «secret:blue7-Heron22!» which is unwise.
Someone committed client_secret=«secret:9fQ2mZx81LkPa7Vt3Rw0YbNc5HdE6uJs» to the main branch.
Log in as admin with pwd: «secret:sunflower42» and change it at once.
Please wire the deposit to «iban:DE89 3704 0044 0532 0130 00» by Monday.
Rent is paid into «iban:GB29 NWBK 6016 1331 9268 19» every month.
The parcel was left outside «address:42 Maple Street» in the rain.
We finally sold the house on «address:1180 Juniper Avenue», roof and all.
Turn left and look for «address:7 Orchard Lane».
The operation was performed by Dr. «name:Helen Varga» on short notice.
Hello, my name is «name:Tomas Reyes» and I have a complaint.
The register lists «name:Edith Malone», born «birth_date:14 March 1961», as the owner.
The applicant gave a date of birth: «birth_date:1984-07-12» and nothing else.
The twins were born on «birth_date:June 3, 1992» in a small town.
I had lunch with «name:Priya Nair» yesterday.
Forgot your password: click the link below.
The secret is patience, and the token gesture helps.
We arrived at dawn dot matrix printers were still humming.
Your tracking number 9400111899223345 is on the receipt.
The treaty was signed on 12 June 1985 in Luxembourg.
New York and San Francisco both raised fares.
Use std::vector unless you measured something better.
Build 10.0.19045.3693 fixed the crash at 14:05:33.
The stadium holds 68,500 people and cost $1,200,000.
Chapter 12 Advanced Topics starts on page 301.
Wall Street had its worst day since 2008.
See commit 3f2a9c1d8e7b6a5f4e3d2c1b0a998877665544aa for details.
""".splitlines()


def parse_annotated_sentences() -> tuple[list[bytes], set[tuple[int, str, bytes]]]:
    """Return the sentences without annotations, and a (sentence index, kind, text) tuple for each entity."""
    pattern = re.compile(r"«(\w+):(.*?)»")
    entities = {
        (index, kind, text.encode())
        for index, line in enumerate(ANNOTATED_SENTENCES)
        for kind, text in pattern.findall(line)
    }
    return [pattern.sub(r"\2", line).encode() for line in ANNOTATED_SENTENCES], entities
