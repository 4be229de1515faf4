"""Reports over the bronze tables of a worklist: composition, components, sequences, supersession,
data quality, and a method classifier.

Each job takes (spark, folder) and parses the folder's worklist entries; pass
`source=StoredBronze(store, spec, entries)` to read a loaded store's tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.operators import composition, sequences, supersession
from cifload.operators.proximity import close_pairs
from cifload.plans.bronze import CHEM_COMP, ENTITY, EXPTL, OBS_SPR, POLY_SEQ, bronze_atom_site, bronze_source
from cifload.sources import tables


def entry_composition(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Each worklist entry's make-up: entity counts by type, molecules, residues, components, methods."""
    v = bronze_source(spark, folder, source)
    return composition.entry_composition(v.entries, v.rows(ENTITY), v.rows(POLY_SEQ), v.rows(CHEM_COMP),
                                         v.rows(EXPTL)).drop("polymer_mean_weight")


def method_counts(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Entries and rows per experimental method."""
    return composition.method_counts(bronze_source(spark, folder, source).rows(EXPTL))


def entity_type_summary(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Per entity type: entities, entries, mean formula weight, total molecules."""
    return composition.entity_type_summary(bronze_source(spark, folder, source).rows(ENTITY))


def component_usage(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Per component: declaring entries, sequence positions using it and its most frequent name."""
    v = bronze_source(spark, folder, source)
    return composition.component_usage(v.rows(CHEM_COMP), v.rows(POLY_SEQ))


def top_components(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """The 20 components declared by the most entries."""
    ce = composition.component_entries(bronze_source(spark, folder, source).rows(CHEM_COMP))
    return composition.top_n(ce, 20, [F.desc("entries"), F.asc("id")])


def component_attribute_conflicts(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Components whose weight, formula or name differ between declaring entries."""
    return composition.component_attribute_conflicts(bronze_source(spark, folder, source).rows(CHEM_COMP))


def atom_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of atoms of one worklist entry that lie closer together than one angstrom."""
    return close_pairs(bronze_atom_site(spark, folder))


def component_dictionary(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """The component rows repeated in every entry, merged into one row per chemical component."""
    return composition.component_dictionary(bronze_source(spark, folder, source).rows(CHEM_COMP))


def polymer_sequences(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Each polymer entity's monomer sequence, length and alternative positions."""
    return sequences.polymer_sequences(bronze_source(spark, folder, source).rows(POLY_SEQ))


def microheterogeneity_sites(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Sequence positions holding two or more alternative monomers."""
    return sequences.microheterogeneity_sites(bronze_source(spark, folder, source).rows(POLY_SEQ))


def identical_sequence_groups(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Sequences shared by polymer entities of two or more entries."""
    return sequences.identical_sequence_groups(polymer_sequences(spark, folder, source))


def frequent_sequence_trimers(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """The 20 most frequent runs of three consecutive monomers."""
    return sequences.frequent_trimers(polymer_sequences(spark, folder, source), 20)


def similar_sequence_pairs(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Entity pairs of different entries with trimer-set Jaccard index >= 0.8 (banded MinHash, exact check)."""
    return sequences.similar_pairs(polymer_sequences(spark, folder, source))


def superseded_pairs(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """One row per replaced entry and its replacement, with the date."""
    v = bronze_source(spark, folder, source)
    return supersession.superseded_pairs(v.rows(OBS_SPR), tables.archive_paths(spark, folder))


def supersession_closure(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """For every replaced entry, the entry that finally replaces it and the number of steps."""
    return supersession.closure(superseded_pairs(spark, folder, source))


def obsolete_entries_on_worklist(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Worklist entries replaced by another entry, with their final replacement."""
    v = bronze_source(spark, folder, source)
    pairs = supersession.superseded_pairs(v.rows(OBS_SPR), tables.archive_paths(spark, folder))
    clos = supersession.closure(pairs)
    on_list = v.entries.select(F.col("experiment_id").alias("final_id"), F.lit(True).alias("final_on_worklist"))
    hit = v.entries.select("experiment_id").join(clos.withColumnRenamed("old_id", "experiment_id"), "experiment_id")
    return hit.join(on_list, "final_id", "left").select(
        "experiment_id", "final_id", "steps", F.coalesce("final_on_worklist", F.lit(False)).alias("final_on_worklist"))


def bronze_column_profile(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Per bronze table and spec column: rows, filled, nulls and distinct values."""
    v = bronze_source(spark, folder, source)
    frames = {t.name: v.rows(t.name) for t in v.spec.tables}
    cols = {t.name: [c.name for c in t.columns] for t in v.spec.tables}
    prof = composition.column_profile(frames, cols)
    counts = v.row_counts().groupBy("table_name").agg(F.sum("rows").alias("rows"))
    listing = spark.createDataFrame([(t, c) for t, cs in cols.items() for c in cs], "table_name string, column_name string")
    out = listing.join(counts, "table_name", "left").join(prof.drop("row_count"), ["table_name", "column_name"], "left")
    zero = F.lit(0).cast("long")
    return out.select("table_name", "column_name", F.coalesce("rows", zero).alias("row_count"),
                      F.coalesce("non_null", zero).alias("non_null"),
                      F.coalesce("nulls", F.coalesce("rows", zero)).alias("nulls"),
                      F.coalesce("distinct_values", zero).alias("distinct_values"))


def predict_experimental_method(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Predict an entry's method from its make-up; entries whose id ends in a digit are held out.

    A random forest (Spark ML) is trained on entries with exactly one method, using the numeric
    composition counts and the mean formula weight of the polymer entities.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    v = bronze_source(spark, folder, source)
    comp = composition.entry_composition(v.entries, v.rows(ENTITY), v.rows(POLY_SEQ), v.rows(CHEM_COMP), v.rows(EXPTL))
    ex = comp.where(F.size("methods") == 1).withColumn("label_text", F.col("methods")[0])
    feats = ["polymer_entities", "nonpolymer_entities", "water_entities", "molecules", "residues", "components"]
    ex = ex.select("experiment_id", "label_text", *[F.col(c).cast("double").alias(c) for c in feats],
                   F.coalesce("polymer_mean_weight", F.lit(0.0)).alias("polymer_mean_weight"))
    is_test = F.col("experiment_id").rlike("[0-9]$")
    train, test = ex.where(~is_test), ex.where(is_test)
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=feats + ["polymer_mean_weight"], outputCol="features")
    forest = RandomForestClassifier(numTrees=50, maxDepth=8, seed=7)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = Pipeline(stages=[indexer, assembler, forest, back]).fit(train)
    return model.transform(test).select("experiment_id", F.col("label_text").alias("actual"), "predicted")
