"""Manually maintained keyword lists, used as default arguments for the operators."""

from typing import NamedTuple


class RoleRule(NamedTuple):
    """Maps titles containing any of the lowercase keywords to a role class. The lowest ``rule_no`` takes precedence."""

    rule_no: int
    role_class: str
    keywords: tuple[str, ...]


class Region(NamedTuple):
    """Maps locations containing any of the lowercase keywords to a region."""

    code: str
    name: str
    keywords: tuple[str, ...]


class SearchRole(NamedTuple):
    """A role to collect, with its spelling for WTTJ and reports (``role``) and for FT searches (``ft_role``)."""

    role: str
    ft_role: str


# Roles to collect. FT search terms have no accents.
SEARCH_ROLES = tuple(
    SearchRole(role, role.replace("é", "e"))
    for role in (
        "Data Engineer",
        "Analytics Engineer",
        "Data Analyst",
        "Data Scientist",
        "Machine Learning Engineer",
        "MLOps",
        "Business Analyst",
        "Product Owner",
        "Chef de projet IT",
        "Développeur Full Stack",
        "Développeur Backend",
        "Cloud Engineer",
        "DevOps",
        "Consultant Data",
        "QA Engineer",
        "Security Engineer",
    )
)

# Skills to match in descriptions, in alphabetical order.
SKILL_TERMS = (
    "agile",
    "airflow",
    "ansible",
    "api",
    "athena",
    "aws",
    "azure",
    "azure synapse",
    "bash",
    "bigquery",
    "blob storage",
    "ci/cd",
    "cypress",
    "data factory",
    "databricks",
    "dataflow",
    "dataops",
    "dbt",
    "deep learning",
    "devops",
    "docker",
    "emr",
    "excel",
    "gcp",
    "git",
    "github",
    "gitlab",
    "glue",
    "google cloud",
    "graphql",
    "hadoop",
    "hive",
    "java",
    "jenkins",
    "jest",
    "jira",
    "junit",
    "k8s",
    "kafka",
    "kanban",
    "keras",
    "kubernetes",
    "lambda",
    "lightgbm",
    "linux",
    "llm",
    "looker",
    "machine learning",
    "microservices",
    "microstrategy",
    "mlflow",
    "mlops",
    "nlp",
    "numpy",
    "owasp",
    "pandas",
    "pentest",
    "postman",
    "power bi",
    "powerbi",
    "presto",
    "pub/sub",
    "pyspark",
    "pytest",
    "python",
    "pytorch",
    "qlik",
    "r",
    "redshift",
    "rest",
    "s3",
    "scala",
    "scikit",
    "scikit-learn",
    "scrum",
    "selenium",
    "shell",
    "siem",
    "sklearn",
    "snowflake",
    "soc",
    "sonarqube",
    "spark",
    "splunk",
    "sql",
    "synapse",
    "tableau",
    "tensorflow",
    "terraform",
    "trino",
    "vault",
    "xgboost",
)

# Name substrings that identify IT services firms (ESN) and staffing agencies, in alphabetical order.
SERVICE_FIRMS = (
    "accenture",
    "actinvision",
    "adecco",
    "alten",
    "altran",
    "atos",
    "capgemini",
    "cgi",
    "devoteam",
    "exalt",
    "extia",
    "hardis",
    "hays",
    "ibm",
    "jakala",
    "manpower",
    "meritis",
    "michael page",
    "neurones",
    "nexton",
    "randstad",
    "sia partners",
    "sii",
    "sopra",
    "talan",
    "thales",
    "wavestone",
)

# Role classes used in the salary reports, with the title keywords that map to each.
ROLE_RULES = (
    RoleRule(1, "Data Engineer", ("data engineer",)),
    RoleRule(2, "Analytics Engineer", ("analytics engineer",)),
    RoleRule(3, "Data Analyst", ("data analyst", "analyste")),
    RoleRule(4, "Data Scientist", ("data scientist",)),
    RoleRule(5, "ML Engineer", ("machine learning",)),
    RoleRule(6, "MLOps", ("mlops",)),
    RoleRule(7, "Business Analyst", ("business analyst",)),
    RoleRule(8, "Product Owner", ("product owner",)),
    RoleRule(9, "DevOps", ("devops",)),
    RoleRule(10, "Cloud Engineer", ("cloud",)),
    RoleRule(11, "Dev Full Stack", ("full stack", "fullstack")),
    RoleRule(12, "Dev Backend", ("backend",)),
    RoleRule(13, "QA Engineer", ("qa", "test")),
    RoleRule(14, "Security Engineer", ("secu", "security", "cyber")),
)


def _region(code: str, name: str, places: str, departments: str) -> Region:
    """Build a region. FT formats locations like '69 - Lyon', so department 69 is matched as '69 -'."""
    return Region(
        code,
        name,
        (*places.split(", "), *(f"{number} -" for number in departments.split())),
    )


# The regions of mainland France: official code, name, place names and department numbers.
REGIONS = (
    _region(
        "84",
        "Auvergne-Rhône-Alpes",
        "auvergne, rhône-alpes, lyon, grenoble",
        "01 03 07 15 26 38 42 43 63 69 73 74",
    ),
    _region(
        "27",
        "Bourgogne-Franche-Comté",
        "bourgogne, franche-comté, dijon",
        "21 25 39 58 70 71 89 90",
    ),
    _region("53", "Bretagne", "bretagne, rennes", "22 29 35 56"),
    _region(
        "24",
        "Centre-Val de Loire",
        "centre-val de loire, tours, orléans",
        "18 28 36 37 41 45",
    ),
    _region("94", "Corse", "corse, ajaccio", "2a 2b"),
    _region(
        "44", "Grand Est", "grand est, strasbourg", "08 10 51 52 54 55 57 67 68 88"
    ),
    _region("32", "Hauts-de-France", "hauts-de-france, lille", "02 59 60 62 80"),
    _region("11", "Île-de-France", "île-de-france, paris", "75 77 78 91 92 93 94 95"),
    _region("28", "Normandie", "normandie, rouen, caen", "14 27 50 61 76"),
    _region(
        "75",
        "Nouvelle-Aquitaine",
        "nouvelle-aquitaine, bordeaux",
        "16 17 19 23 24 33 40 47 64 79 86 87",
    ),
    _region(
        "76",
        "Occitanie",
        "occitanie, toulouse, montpellier",
        "09 11 12 30 31 32 34 46 48 65 66 81 82",
    ),
    _region("52", "Pays de la Loire", "pays de la loire, nantes", "44 49 53 72 85"),
    _region(
        "93",
        "Provence-Alpes-Côte d'Azur",
        "provence, marseille, nice",
        "04 05 06 13 83 84",
    ),
)
