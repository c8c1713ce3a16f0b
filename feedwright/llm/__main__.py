from feedwright.llm.cli import main

main()
