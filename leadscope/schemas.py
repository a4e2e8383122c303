"""Declared schemas of the input tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SITES = _text(
    "cnpj_basico", "cnpj", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
    "nome_cidade_exterior", "pais", "data_inicio_atividades", "cnae_fiscal",
    "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero", "complemento",
    "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2",
    "ddd_fax", "fax", "correio_eletronico", "situacao_especial", "data_situacao_especial",
)

COMPANIES = _text(
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "porte_empresa", "ente_federativo_responsavel",
)

PARTNERS = _text(
    "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio",
    "qualificacao_socio", "data_entrada_sociedade", "pais", "representante_legal",
    "nome_do_representante", "qualificacao_representante_legal", "faixa_etaria",
)

MUNICIPALITIES = _text("municipio_nome", "ibge", "rf", "uf", "cep_inicio", "cep_fim")

EXPECTED_RANGES = T.StructType([
    T.StructField("municipio_nome", T.StringType(), True),
    T.StructField("min", T.LongType(), True),
    T.StructField("max", T.LongType(), True),
    T.StructField("fonte", T.StringType(), True),
])

SECTOR_CENSUS_RAW = _text("municipio_nome", "secao_nome", "n_empresas", "ano_referencia")

_INT = T.IntegerType()
MOVEMENTS = T.StructType(
    [T.StructField(n, _INT, True) for n in ("competenciamov", "uf", "municipio")]
    + [T.StructField("secao", T.StringType(), True)]
    + [T.StructField(n, _INT, True) for n in (
        "subclasse", "saldomovimentacao", "cbo2002ocupacao", "categoria",
        "graudeinstrucao", "idade")]
    + [T.StructField("horascontratuais", T.DoubleType(), True)]
    + [T.StructField(n, _INT, True) for n in (
        "sexo", "tipoempregador", "tipoestabelecimento", "tipomovimentacao",
        "indtrabintermitente")]
    + [T.StructField("salario", T.DoubleType(), True)]
    + [T.StructField(n, _INT, True) for n in (
        "tamestabjan", "competenciadec", "indicadordeforadoprazo")]
    + [T.StructField("recebido_em", T.TimestampType(), True)]
)

# Movements of identified employers; ``cnpj`` is the hiring or dismissing site.
IDENTIFIED_MOVEMENTS = T.StructType([
    T.StructField("cnpj", T.StringType(), True),
    T.StructField("competenciamov", _INT, True),
    T.StructField("saldomovimentacao", _INT, True),
])

# Site columns carried into the regional extract, with the extract's names.
EXTRACT_SITE_COLUMNS = (
    ("cnpj_basico", "cnpj_basico"),
    ("cnpj", "cnpj"),
    ("cnae_fiscal", "cnae_fiscal_principal"),
    ("cnae_fiscal_secundaria", "cnae_fiscal_secundaria"),
    ("situacao_cadastral", "situacao_cadastral"),
    ("data_inicio_atividades", "data_inicio_atividade"),
    ("municipio", "municipio"),
    ("uf", "uf"),
    ("bairro", "bairro"),
    ("cep", "cep"),
    ("logradouro", "logradouro"),
    ("numero", "numero"),
    ("complemento", "complemento"),
    ("correio_eletronico", "correio_eletronico"),
    ("ddd1", "ddd1"),
    ("telefone1", "telefone1"),
)
COMPANY_ATTRIBUTES = (
    "razao_social", "natureza_juridica", "qualificacao_responsavel", "porte_empresa",
    "capital_social",
)
EXTRACT_COLUMNS = tuple(n for _, n in EXTRACT_SITE_COLUMNS) + COMPANY_ATTRIBUTES + (
    "qtd_socios", "municipio_nome",
)

# Unused raw-dump columns that cleaning drops where present.
UNUSED_RAW_COLUMNS = (
    "motivo_situacao_cadastral", "nome_cidade_exterior", "pais",
    "identificador_matriz_filial", "situacao_especial", "data_situacao_especial",
    "ddd2", "telefone2", "ddd_fax", "fax",
)

# Column order of the cleaned, segmented and scored tables.
CLEAN_COLUMNS = (
    "cnpj_basico", "cnpj_completo", "cnae_fiscal_principal", "cnae_fiscal_secundaria",
    "situacao_cadastral", "data_inicio_atividade", "municipio", "uf", "bairro", "cep",
    "logradouro", "numero", "complemento", "correio_eletronico", "ddd1", "telefone1",
    "razao_social", "natureza_juridica", "qualificacao_responsavel", "porte_empresa",
    "capital_social", "qtd_socios", "municipio_nome", "anos_operacao",
)
SEGMENTED_COLUMNS = CLEAN_COLUMNS + ("segmento", "secao_cnae", "setor_nome")
SCORED_COLUMNS = SEGMENTED_COLUMNS + ("score", "score_label", "score_ordem", "faixa_score")
LEAD_COLUMNS = SCORED_COLUMNS + ("ltv_estimado",)
SCORE_DISTRIBUTION_COLUMNS = (
    "cnpj_basico", "municipio_nome", "segmento", "score", "score_label", "score_ordem",
    "faixa_score", "setor_nome", "porte_empresa", "qtd_socios", "capital_social",
    "anos_operacao",
)

# Declared types of the segmented table when it is read back from CSV.
SEGMENTED_TYPES = T.StructType([
    T.StructField(
        n,
        {
            "data_inicio_atividade": T.DateType(),
            "ddd1": T.LongType(),
            "telefone1": T.LongType(),
            "qtd_socios": T.LongType(),
            "capital_social": T.DoubleType(),
            "anos_operacao": T.DoubleType(),
        }.get(n, T.StringType()),
        True,
    )
    for n in SEGMENTED_COLUMNS
])

FINDINGS = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("subject", T.StringType(), True),
    T.StructField("observed", T.DoubleType(), True),
    T.StructField("lo", T.DoubleType(), True),
    T.StructField("hi", T.DoubleType(), True),
    T.StructField("status", T.StringType(), False),
])
