from panelworks.cli import main, discover_queries
from panelworks.llm import queries

if __name__ == "__main__":
    main(queries=list(discover_queries([queries]).values()))
