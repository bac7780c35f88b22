"""The registries of the lake and their delivery formats.

A *stage table* holds one row per delivered record, every column a nullable
string with a lower-case name.  A *raw source* is the delivery of one
registry as delimited Latin-1 text with a header line.  Operators take column
names as arguments; the values here are presets for the six known registries.
"""

from __future__ import annotations

from dataclasses import dataclass

ENCOUNTER_COLUMNS = (
    "personaid", "tipoeventoripsdesc", "codigo", "dxprincipal", "dxegreso",
    "finalidadprocedimientoscd", "finalidadconsultacd", "tipousuariocd", "causaexternacd",
    "prestador", "estadosalidacd", "tipodiagnosticoprincipalcd", "codigoprocedimiento",
    "municipiocd", "fechaid", "edad", "sexodesc", "costoconsulta", "costoprocedimiento",
    "numerodiasestancia",
)

BIRTH_COLUMNS = (
    "personaid", "fechanacimiento", "sexo", "regimenafiliacion", "administradora",
    "codigoetnia", "municipioresidencia", "semanasgestacion", "edadmadre",
    "fechacertificado", "ips", "peso",
)

DEATH_COLUMNS = (
    "personaid", "sexo", "regimenafiliacion", "administradora", "codigoetnia",
    "municipioresidencia", "semanasgestacion", "edadmadre", "fechadefuncion", "ips",
    "peso", "anoid",
)

CASE_COLUMNS = (
    "personaid", "evento", "anioepidemiologico", "semanaepidemilogica", "prestador",
    "codigoadministradora", "administradora", "edad", "unidadmedidaedad", "sexo",
    "tiporegimen", "codigocupacion", "ocupacion", "etnia", "clasificacioninicialcaso",
    "pacientehospitalizado", "seguimientofinalcaso", "fechanotificacion", "fechaconsulta",
    "fechainiciosintomas", "fechahospitalizacion", "fechadefuncion", "fechancto",
    "fechaajuste", "gp_discapacidad", "gp_despazados", "gp_migrantes", "gp_carcelarios",
    "gp_gestantes", "gp_indigenas", "gp_poblacionicbf", "gp_madrescomunitarias",
    "gp_desmovilizados", "gp_psiquia", "gp_victimasviolencia", "gp_otros",
    "codigopaisocurrencia", "paisocurrencia", "codigodepartamentoocurrencia",
    "departamentoocurrencia", "codigomunicipioocurrencia", "municipioocurrencia",
    "codigodepartamentonotificacion", "departamentonotificacion",
    "codigomunicipionotificacion", "municipionotificacion", "codigodepartamentoresidencia",
    "departamentoresidencia", "codigomunicipioresidencia", "municipioresidencia", "area",
    "condicionfinal", "codigodiagnosticodefuncion", "diagnosticodefuncion", "tipoupgd",
    "estadofinalcaso", "confirmado",
)

# Comorbidity-history and risk-factor flags of the COVID-19 follow-ups, in
# table order; each one is a dashboard table of its own.
FOLLOWUP_FLAGS = (
    "antecedentevih", "antecedentehipertension", "antecedentediabetes",
    "antecedenteenfermedadhuerfana", "antecedentecancer", "antecedenteartritis",
    "antecedenteerc", "antecedenteepoc", "antecedenteasma", "antecedenteobesidad",
    "factorriesgomayor59", "factorriesgodiabetes", "factorriesgoenfermedadcardiovascular",
    "factorriesgoenfermedadrespiratoriacronica", "factorriesgocancer",
    "factorriesgoinmunodeficiencia", "factorriesgocondicionimpidaaislamiento",
)

FOLLOWUP_COLUMNS = (
    ("personaid",) + FOLLOWUP_FLAGS + (
        "fechaingresoatencion", "fechaegresoatencion", "fecharegistro", "fechaseguimiento",
        "departamentoatencion", "municipioatencion", "ambitoatencion",
        "signosalarmarespiracionrapida", "signosalarmafiebre", "signosalarmapechosuena",
        "signosalarmasomnolencia", "signosalarmaconvulsiones", "signosalarmadecaimiento",
        "signosalarmadeterioro", "sintomasfiebre", "sintomastos", "sintomasfatiga",
        "sintomasdificultadrespirar", "sintomasdolorgarganta", "sintomasdolorcabeza",
        "soportehemodinamico", "soporteventilatorio",
    )
)

VACCINE_COLUMNS = (
    "idanonimizado", "personabasicaid", "nrodosis", "biologico", "fechaaplicacion",
    "codigodepartamentoaplicacion", "departamentoaplicacion", "codigomunicipioaplicacion",
    "municipioaplicacion", "codigodepartamentoresidencia", "departamentoresidencia",
    "codigomunicipioresidencia", "municipioresidencia", "tipodocumentoidentificacion",
    "sexo", "edad", "tiporegimenafiliacion", "criteriopriorizacion", "cac_hta",
    "cac_hta_fechadiagnostico", "cac_dm", "cac_dm_fechadiagnostico", "cac_erc",
    "cac_erc_fechadiagnostico", "cac_vih", "cac_vih_fechadiagnostico", "cac_cancer",
    "cac_cancer_fechadiagnostico", "defuncionsospechosocovid", "fechadefuncion",
    "codigodepartamentoocurrencia", "departamentoocurrencia", "codigomunicipioocurrencia",
    "municipioocurrencia", "codigodepartamentoresidenciafallecido",
    "departamentoresidenciafallecido", "codigomunicipioresidenciafallecido",
    "municipioresidenciafallecido", "sitiodefuncion", "recibioasistenciamedica",
    "arearesidenciafallecido", "causabasicadefuncion", "causaantecedente1defuncion",
    "causaantecedente2defuncion", "causaantecedente3defuncion",
)

# Case variables of the notifiable-disease dashboard tables.
CASE_VARIABLES = (
    "evento", "tiporegimen", "area", "pacientehospitalizado", "condicionfinal",
    "diagnosticodefuncion",
)

# Grouping keys of the vaccination dashboard table after (anio, mes).
VACCINATION_KEYS = (
    "sexo", "edad", "tiporegimenafiliacion", "nrodosis", "biologico", "cac_hta", "cac_dm",
    "cac_erc", "cac_vih", "cac_cancer", "causabasicadefuncion", "defuncionsospechosocovid",
)

# Grouping keys of the births and deaths dashboard tables after (anio, mes).
BIRTH_DEATH_KEYS = ("sexo", "edadmadre", "regimenafiliacion")

# The twelve encounter breakdowns: extra keys after (anio, mes), in order.
ENCOUNTER_BREAKDOWNS = (
    (),
    ("sexodesc",),
    ("municipiocd",),
    ("tipoeventoripsdesc",),
    ("tipodiagnosticoprincipalcd",),
    ("dxprincipal",),
    ("codigoprocedimiento",),
    ("municipiocd", "sexodesc"),
    ("tipoeventoripsdesc", "sexodesc"),
    ("edad",),
    ("municipiocd", "tipoeventoripsdesc", "dxprincipal", "sexodesc", "edad"),
    ("sexodesc", "edad"),
)

ENCOUNTER_DIMENSIONS = (
    "sexodesc", "municipiocd", "tipoeventoripsdesc", "tipodiagnosticoprincipalcd",
    "dxprincipal", "codigoprocedimiento", "edad",
)


@dataclass(frozen=True)
class Registry:
    """A staged registry: its person id, period column and expected span."""

    name: str
    id_column: str
    period_column: str
    period_kind: str  # "compact" (yyyyMM...) or "date" (yyyy-MM-dd...)
    span: tuple[int, int]  # first and last yyyyMM month
    columns: tuple[str, ...]


REGISTRIES: dict[str, Registry] = {
    r.name: r
    for r in (
        Registry("encounters", "personaid", "fechaid", "compact", (200901, 202212), ENCOUNTER_COLUMNS),
        Registry("births", "personaid", "fechanacimiento", "compact", (201401, 202312), BIRTH_COLUMNS),
        Registry("deaths", "personaid", "fechadefuncion", "compact", (201401, 202312), DEATH_COLUMNS),
        Registry("disease_cases", "personaid", "fechanotificacion", "date", (200901, 202312), CASE_COLUMNS),
        Registry("covid_followups", "personaid", "fecharegistro", "date", (202003, 202304), FOLLOWUP_COLUMNS),
        Registry("vaccine_doses", "personabasicaid", "fechaaplicacion", "date", (202101, 202312), VACCINE_COLUMNS),
    )
}

REGISTRY_NAMES = tuple(REGISTRIES)


@dataclass(frozen=True)
class RawSource:
    """A raw delivery format: separator, staged names (their count is the width)."""

    name: str
    separator: str
    stage_table: str
    columns: tuple[str, ...]
    charset: str = "ISO-8859-1"

    @property
    def width(self) -> int:
        return len(self.columns)


RAW_SOURCES: dict[str, RawSource] = {
    s.name: s
    for s in (
        RawSource("nacimientos", ",", "births", BIRTH_COLUMNS),
        RawSource("defunciones", "|", "deaths", DEATH_COLUMNS),
        RawSource("rips", "|", "encounters", ENCOUNTER_COLUMNS),
        RawSource("sivigila", ",", "disease_cases", CASE_COLUMNS),
        RawSource("segcovid", ",", "covid_followups", FOLLOWUP_COLUMNS),
        RawSource("vacunascovid", "|", "vaccine_doses", VACCINE_COLUMNS),
    )
}


# Column names of the delivered headers, in the order of the staged columns.
_DELIVERED_COLUMNS = {
    "nacimientos": (
        "PersonaID", "FechaNacimientoAAAAMM", "Sexo", "RegimenAfiliacionSGSSS", "Administradora",
        "CodigoPertenenciaEtnica", "municipioResidencia", "SemanasGestacion", "EdadMadreMomentoDiagnostico",
        "FechaCertificadoAAAAMM", "IpsDondeRealizaParto", "Peso",
    ),
    "defunciones": (
        "PersonaID", "Sexo", "RegimenAfiliacionSGSSS", "Administradora", "CodigoPertenenciaEtnica",
        "municipioResidencia", "SemanasGestacion", "EdadMadreMomentoDiagnostico", "FechaDefuncionAAAAMM",
        "IpsDondeRealizaParto", "Peso", "AnoID",
    ),
    "rips": (
        "PersonaID", "TipoEventoRIPSDesc", "Codigo", "DxPrincipal", "DxEgreso", "FinalidadProcedimientosCD",
        "FinalidadConsultaCD", "TipoUsuarioCD", "CausaExternaCD", "Prestador", "EstadoSalidaCD",
        "TipoDiagnosticoPrincipalCD", "CodigoProcedimiento", "MunicipioCD", "fechaid", "edad", "SexoDesc",
        "CostoConsulta", "CostoProcedimiento", "NumeroDiasEstancia",
    ),
}

# Staged names by delivered name, by source.
DELIVERED_NAMES: dict[str, dict[str, str]] = {
    source: dict(zip(names, RAW_SOURCES[source].columns, strict=True)) for source, names in _DELIVERED_COLUMNS.items()
}
