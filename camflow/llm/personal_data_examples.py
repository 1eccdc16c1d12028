"""Labelled lines that the personal-data model learns from.

All people, numbers, addresses and keys are made up. Labelled parts stand in
``[[kind|text]]``; everything else is ordinary text.
"""

EXAMPLES = (
    "write to [[email|jo.hill@mail.example.com]] or call [[phone|+1 (803) 555-0142]] today",
    "contact: [[email|a.34@mail7.example.com]].",
    "send it to [[email|ana_b+news@shop.example.org]], please",
    "from [[email|k@example.net]] on 12 May 2021 at 10:45",
    "reach me at [[phone|+44 20 7946 0958]] after 6 pm",
    "tel. [[phone|+49-30-5550-1234]] or room 214",
    "phone: [[phone|(803) 555-0187]] extension 12",
    "call [[phone|803-555-0123]] now",
    "server [[ip|192.168.17.4]] did not answer in 300 ms",
    "the host [[ip|97.51.17.173]] was blocked 3 times",
    "login from [[ip|10.0.0.25]], port 8080",
    "paid with [[card|4111111111111111]] on Friday",
    "card [[card|5500 0000 0000 0004]] expires 09/27",
    "number [[card|4012-8888-8888-1881]] was charged 25.90",
    'token = "[[secret|04dbebab91ab85687d33eeaaf9ac699e1188f962]]" was found',
    'api_key: "[[secret|9f86d081884c7d659a2feaa0c55ad015a3bf4f1b]]"',
    "password = [[secret|hX7kQ92mPz4LwT8vRb3N]] and nothing else",
    'secret = "[[secret|A81C9E0F5B7D42E6930F1A2B3C4D5E6F]]"!!',
    "TOKEN = \"[[secret|9233A8ECF7C5B09FE5949719B6B82BC439E9329B]]\"!! IN",
    "see section 3.2.1 and table 4 of the 2019 report",
    "version 2.10.3 fixes 14 bugs in 7 files",
    "it costs $1,299.00 or 1.150 euros, 20% less than in 2018",
    "open 9-17, closed 12:30-13:15 on 24.12.2020",
    "the population grew from 1204000 to 1350000 people",
    "x = 15 and y = 27, so x + y = 42",
    "chapter 7 - pages 113-140 (see note 12)",
    "order 20211105 has 3 items @ 5 each",
    "follow @river_news for 24 more stories",
    "isbn 9780000000002 was printed 5000 times",
    "the matrix has 16 rows, 1000000 entries and 4 blocks",
    "at 51.5074, -0.1278 the tower is 96 m high",
    "reference 1234567890123456 is not a payment number",
    "build 7f3a passed 118 tests in 42 s",
    "he ran 10.5 km in 52:07 on 3/4/2022",
)
