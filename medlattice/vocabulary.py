"""Node kinds and edge types used by the biomedical analyses.

Loads and generic operators accept any kind and any type; only the analyses rely on these.
"""

# Values of a node's ``kind``.
ANATOMY = "Anatomy"
COMPOUND = "Compound"
DISEASE = "Disease"
GENE = "Gene"

# Values of an edge's ``metaedge``: the initials of source kind, verb and target kind.
ANATOMY_DOWNREGULATES = "AdG"
ANATOMY_UPREGULATES = "AuG"
BINDS = "CbG"
CAUSES = "CcE"
DOWNREGULATES = "CdG"
PALLIATES = "CpD"
RESEMBLES = "CsC"
TREATS = "CtD"
UPREGULATES = "CuG"
ASSOCIATES = "DaG"
LOCALIZES = "DlA"
INTERACTS = "GiG"
MEMBER_OF = "GmP"

ANATOMY_REGULATES = (ANATOMY_DOWNREGULATES, ANATOMY_UPREGULATES)
REGULATES = (DOWNREGULATES, UPREGULATES)
ACTS_ON_GENE = (BINDS, *REGULATES)
ACTS_ON_DISEASE = (PALLIATES, TREATS)
