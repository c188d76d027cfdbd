"""RDF vocabulary of the graph, written as full IRIs."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
DCTERMS = "http://purl.org/dc/terms/"
DATACITE = "http://purl.org/spar/datacite/"
FABIO = "http://purl.org/spar/fabio/"
LITERAL_REIFICATION = "http://www.essepuntato.it/2010/06/literalreification/"
XSD = "http://www.w3.org/2001/XMLSchema#"
CITO = "http://purl.org/spar/cito/"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
DCT_TITLE = DCTERMS + "title"
HAS_IDENTIFIER = DATACITE + "hasIdentifier"
USES_SCHEME = DATACITE + "usesIdentifierScheme"
HAS_LITERAL = LITERAL_REIFICATION + "hasLiteralValue"
IDENTIFIER_CLASS = DATACITE + "Identifier"
EXPRESSION_CLASS = FABIO + "Expression"
XSD_STRING = XSD + "string"
CITES = CITO + "cites"

# Predicates the graph builder itself produces; anything else in a stored
# graph (citations, for example) is carried over untouched.
BUILT_PREDICATES = (RDF_TYPE, DCT_TITLE, HAS_IDENTIFIER, USES_SCHEME, HAS_LITERAL)

DEFAULT_TITLE = "Untitled"
