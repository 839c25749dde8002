from pitledger.llm.cli import main

main()
