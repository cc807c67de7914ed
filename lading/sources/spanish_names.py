"""Default place-name lookups, used unless the settings specify others."""

# Spanish country names whose English name differs. Unlisted names pass through unchanged.
COUNTRIES = {
    "Afganistán": "Afghanistan",
    "Alemania": "Germany",
    "Arabia Saudí": "Saudi Arabia",
    "Argelia": "Algeria",
    "Azerbaiyán": "Azerbaijan",
    "Bangladés": "Bangladesh",
    "Baréin": "Bahrain",
    "Belice": "Belize",
    "Benín": "Benin",
    "Bielorrusia": "Belarus",
    "Bosnia y Herzegovina": "Bosnia and Herzegovina",
    "Botsuana": "Botswana",
    "Brasil": "Brazil",
    "Bután": "Bhutan",
    "Bélgica": "Belgium",
    "Camboya": "Cambodia",
    "Camerún": "Cameroon",
    "Chipre": "Cyprus",
    "Corea del Sur": "South Korea",
    "Costa de Marfil": "Ivory Coast",
    "Croacia": "Croatia",
    "Dinamarca": "Denmark",
    "EE. UU.": "United States",
    "Egipto": "Egypt",
    "Emiratos Árabes Unidos": "United Arab Emirates",
    "Eslovaquia": "Slovakia",
    "Eslovenia": "Slovenia",
    "España": "Spain",
    "Estados Unidos": "United States",
    "Etiopía": "Ethiopia",
    "Filipinas": "Philippines",
    "Finlandia": "Finland",
    "Francia": "France",
    "Gabón": "Gabon",
    "Grecia": "Greece",
    "Guadalupe": "Guadeloupe",
    "Guayana Francesa": "French Guiana",
    "Guinea Ecuatorial": "Equatorial Guinea",
    "Haití": "Haiti",
    "Hungría": "Hungary",
    "Irak": "Iraq",
    "Irlanda": "Ireland",
    "Irán": "Iran",
    "Italia": "Italy",
    "Japón": "Japan",
    "Jordania": "Jordan",
    "Kazajistán": "Kazakhstan",
    "Kenia": "Kenya",
    "Kirguistán": "Kyrgyzstan",
    "Lesoto": "Lesotho",
    "Libia": "Libya",
    "Lituania": "Lithuania",
    "Luxemburgo": "Luxembourg",
    "Líbano": "Lebanon",
    "Macedonia": "North Macedonia",
    "Malasia": "Malaysia",
    "Marruecos": "Morocco",
    "Martinica": "Martinique",
    "Moldavia": "Moldova",
    "Myanmar (Birmania)": "Myanmar",
    "México": "Mexico",
    "Noruega": "Norway",
    "Nueva Zelanda": "New Zealand",
    "Níger": "Niger",
    "Omán": "Oman",
    "Pakistán": "Pakistan",
    "Panamá": "Panama",
    "Papúa Nueva Guinea": "Papua New Guinea",
    "Países Bajos": "Netherlands",
    "Perú": "Peru",
    "Polonia": "Poland",
    "Reino Unido": "United Kingdom",
    "República Centroafricana": "Central African Republic",
    "República Checa": "Czech Republic",
    "República Democrática del Congo": "Democratic Republic of the Congo",
    "República Dominicana": "Dominican Republic",
    "República de Gambia": "Gambia",
    "República del Congo": "Republic of the Congo",
    "Ruanda": "Rwanda",
    "Rumania": "Romania",
    "Rusia": "Russia",
    "Sierra Leona": "Sierra Leone",
    "Singapur": "Singapore",
    "Siria": "Syria",
    "Suazilandia": "Eswatini",
    "SudAfrica": "South Africa",
    "Sudán": "Sudan",
    "Sudán del Sur": "South Sudan",
    "Suecia": "Sweden",
    "Suiza": "Switzerland",
    "Surinam": "Suriname",
    "Sáhara Occidental": "Western Sahara",
    "Tailandia": "Thailand",
    "Taiwán": "Taiwan",
    "Tayikistán": "Tajikistan",
    "Trinidad y Tobago": "Trinidad and Tobago",
    "Turkmenistán": "Turkmenistan",
    "Turquía": "Turkey",
    "Túnez": "Tunisia",
    "Ucrania": "Ukraine",
    "Uzbekistán": "Uzbekistan",
    "Yibuti": "Djibouti",
    "Zimbabue": "Zimbabwe",
}

# Spanish city names mapped to their English names.
CITIES = {
    "Astracán": "Astrakhan",
    "Berlín": "Berlin",
    "Dublín": "Dublin",
    "Jerusalén": "Jerusalem",
    "Los Ángeles": "Los Angeles",
    "Montréal": "Montreal",
    "Pekín": "Beijing",
    "Rangún": "Yangon",
    "Seúl": "Seoul",
    "Shanghái": "Shanghai",
    "Teherán": "Tehran",
    "Tokio": "Tokyo",
    "Túnez": "Tunis",
}

# US regions as spelled in the export (after trimming), mapped to their standard names.
REGIONS = {
    "South of  USA": "South US",
    "South of USA": "South US",
    "West of USA": "West US",
    "East of USA": "East US",
    "US Center": "Central US",
}

BUILT_IN_PLACE_NAMES = {"country": COUNTRIES, "city": CITIES, "region": REGIONS}
